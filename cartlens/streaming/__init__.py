"""Structured Streaming versions of the incremental reports.

Each job keeps its state in the query's checkpoint and writes, per
micro-batch, a small table of changes (deltas) into a folder named by the
batch id.  Re-running a batch after a failure rewrites the same folder, so the
sink is exactly-once; the current report is the sum of the deltas, which stay
small (one row per report key and batch).
"""
