"""Structured Streaming versions of the incremental jobs.

Every job is a ``foreachBatch`` query whose writes are either keyed by batch id (a
replayed batch overwrites its own folder, so output is exactly once) or recomputed
from stored data (a replay recomputes the same rows). Spark's checkpoint records
which input files each batch took, so a stopped job resumes where it left off.
"""
