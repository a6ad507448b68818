"""Naive reference implementations of the text processing shared by several operators."""

import re


def words(text, lower=False):
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def runs(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def shingles(text, width):
    tokens = words(text, lower=True)
    return set(runs(tokens, min(width, len(tokens)))) if tokens else set()
