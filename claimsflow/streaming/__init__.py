"""Structured Streaming jobs for the event feed and claim files.

Each job takes a streaming DataFrame and returns the started query. By default a query stops once
it has processed all available data; with ``every="1 minute"`` it keeps running at that trigger
interval. On restart, it resumes from its checkpoint.
"""
