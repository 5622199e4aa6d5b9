"""Batch jobs that modify a store. Each is idempotent and can be restarted after an interruption."""
