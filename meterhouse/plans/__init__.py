"""Batch jobs that modify a warehouse. Each is safe to rerun, whether after a failure or by accident."""
