"""Structured Streaming jobs that update tables as files and messages arrive.

Each job takes streaming DataFrames and a warehouse, and returns a writer that can run continuously or
on a schedule with `sinks.drain`. In both cases it resumes from its checkpoint.

Messages can arrive weeks late and must still be processed, so no job sets a watermark. State therefore grows with
the number of messages; on a cluster, use the RocksDB state store.
"""
