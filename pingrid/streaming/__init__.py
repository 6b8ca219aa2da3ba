"""Structured Streaming versions of the jobs, for continuously arriving files.

Logs can arrive days late and late rows must not be dropped, so these streams have no watermark
unless one is configured. Pending rows and running totals are kept in Spark's state store. Every
write is tagged with its batch name, so a batch replayed after a crash replaces its own rows.
"""
