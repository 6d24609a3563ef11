"""Structured Streaming jobs that update stored tables with exactly-once semantics across restarts.

Changes can reach the log weeks late and must not be dropped, so no job sets a watermark. Job state
is kept on disk, in the RocksDB state store or in stored tables, never on the executor heap.
"""
