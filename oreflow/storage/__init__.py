"""Storage layer: plain Parquet folders on any Hadoop-compatible file system.

All writes use the same commit protocol: write the data to a new folder, then create a small JSON file to make it
visible. Nothing is overwritten or deleted, so after a failure readers still see the last committed state and a restart
creates no duplicates. Each dataset or table assumes a single writer at a time.
"""
