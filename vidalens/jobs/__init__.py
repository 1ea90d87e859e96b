"""Batch jobs that save their results. Each is safe to rerun after an interruption at any point."""
