"""Structured Streaming versions of the incremental measures.

Every stream reads parquet files as they land in a folder, keeps its progress in a
checkpoint folder, and writes its result to a versioned table. Stopping a stream at any
point and starting it again with the same checkpoint neither loses nor repeats rows:
the file source records which files each batch read, the state store keeps the
aggregates, and the table records the last finished batch together with its result.
"""
