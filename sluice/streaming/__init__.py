"""Structured Streaming jobs.

Except in ``deadlines``, late rows must never be dropped. That rules out watermark-based eviction,
so Spark's state store would grow unbounded on the executors. These jobs keep their state in tables
on shared storage instead, read only the days or keys that a batch touches, and pre-aggregate every
batch, which the built-in stateful operators do not do for a hot key.
"""
