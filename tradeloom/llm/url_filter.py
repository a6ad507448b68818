"""Allow or block URLs by longest-match lookup in a broadcast trie of rules."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.rows import with_struct_fields

ALLOW, BLOCK = "allow", "block"

# Limit on the combined length of all rules. This allows about half a million rules, which take
# roughly 200 MB in each Python worker.
MAX_RULE_CHARACTERS = 10_000_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# A trie node is a dict keyed by host label or path segment, plus these two sentinel keys.
_PATHS, _ENDINGS = 0, 1


class Rule(NamedTuple):
    """An allow or block rule for paths starting with `path` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = ALLOW,
    max_characters: int = MAX_RULE_CHARACTERS,
) -> DataFrame:
    """Add the `host`, `path`, matching `rule` and `verdict` for each `url`.

    The host follows the first `://` and is ASCII-lowercased. The path ends before `?` or `#`.
    Both are empty for a null URL or one without `://`. The longest matching rule applies, with
    ties broken by longer host and then by block over allow.

    If no rule matches, `rule` is null and the verdict comes from the normalized URL: user info,
    port and trailing dot removed, and an empty path replaced by `/`. This keeps such variants from
    bypassing a rule. If there is still no match, `default` applies. Rows are not deduplicated.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules, max_characters))

    def classify_url(host: str, path: str) -> tuple[str | None, str]:
        if match := longest_match(trie.value, host, path):
            return match
        normalized = host.rpartition("@")[2].partition(":")[0].rstrip("."), path or "/"
        match = normalized != (host, path) and longest_match(trie.value, *normalized)
        return None, match[1] if match else default

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def classify_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        decisions = map(classify_url, hosts.to_pylist(), paths.to_pylist())
        results = pa.array(
            list(decisions), pa.struct({"rule": hosts.type, "verdict": hosts.type})
        )
        columns = [hosts, paths, *results.flatten()]
        return pa.StructArray.from_arrays(columns, ["host", "path", "rule", "verdict"])

    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return with_struct_fields(pages, classify_batch(host, path))


def build_trie(
    rules: Iterable[Rule], max_characters: int = MAX_RULE_CHARACTERS
) -> dict:
    """Build a trie keyed by each rule's host labels in reverse order, then its path segments.

    The text after a path's last slash may be only a prefix of a segment, so it is stored under
    `_ENDINGS` in the node reached by the complete segments.
    """
    root: dict = {}
    total_chars = 0
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or not host or path[:1] not in ("", "/"):
            raise ValueError(
                f"not a rule: {verdict!r} for host {host!r} and path {path!r}"
            )
        total_chars += len(host) + len(path)
        if total_chars > max_characters:
            raise ValueError(
                f"the rules exceed the {max_characters} characters one may broadcast"
            )
        host = host.encode().lower().decode()
        *segments, prefix = path.split("/")
        node = root
        for key in (*reversed(host.split(".")), _PATHS, *segments, _ENDINGS):
            node = node.setdefault(key, {})
        entry = (
            len(host) + len(path),
            len(host),
            verdict == BLOCK,
            host + path,
            verdict,
        )
        node[prefix] = max(entry, node.get(prefix, entry))
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the text and verdict of the longest matching rule, or None if no rule matches."""
    best = max(
        _iter_matching_rules(trie, host.split("."), path.split("/")), default=None
    )
    return best and best[-2:]


def _iter_matching_rules(
    host_node: dict, labels: list[str], segments: list[str]
) -> Iterator[tuple]:
    for label in reversed(labels):
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(_PATHS)
        for segment in segments:
            if path_node is None:
                break
            entries = path_node.get(_ENDINGS, {})
            if len(entries) > len(segment):
                prefixes = (segment[:length] for length in range(len(segment) + 1))
            else:
                prefixes = filter(segment.startswith, entries)
            yield from (entries[prefix] for prefix in prefixes if prefix in entries)
            path_node = path_node.get(segment)
