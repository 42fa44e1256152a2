"""Batch jobs that write output. Each is safe to rerun, including after an interruption."""
