"""Streaming jobs that update tables incrementally as files arrive.

Rows can arrive weeks late and must not be dropped, so no stream uses a watermark. State is stored
in RocksDB or in the target table itself, and every job can be stopped and restarted at any point.
"""
