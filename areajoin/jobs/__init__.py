"""Batch jobs that publish tables. Each is idempotent and safe to rerun after an interruption."""
