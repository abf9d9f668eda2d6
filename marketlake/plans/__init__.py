"""Batch jobs that read and write lake tables. Each is safe to rerun after an interruption."""
