"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame and returns the started query. Given an ``every`` trigger interval, such as
"5 minutes", it runs until stopped; otherwise it processes the available data and exits. No job sets a watermark,
because rows may arrive years late and must still be included. Results don't depend on batch sizes, arrival order or
restarts.

Each table is tied to the ``checkpoint`` folder of the stream that writes it; both must be accessible to all executors.
"""
