"""Measure the peak memory that a call allocates in Python, NumPy and pandas."""

import tracemalloc


def peak_bytes(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
