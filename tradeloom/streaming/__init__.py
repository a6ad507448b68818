"""Structured Streaming jobs that update tables incrementally as files arrive.

No watermark is used, because a filing can be corrected decades later and late data must never be
dropped. Final results are independent of arrival order and micro-batch boundaries.
"""
