"""Structured Streaming jobs.

Each job takes a stream and a store and returns a `DataStreamWriter` that checkpoints to that
store. The caller chooses the trigger and starts the query. No job sets a watermark: vendors correct data of
any age, and a watermark would drop those corrections.
"""
