"""Batch jobs that write reports or maintain stored tables."""
