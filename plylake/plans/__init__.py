"""Batch jobs that read from and write to the data lake. All jobs are safe to rerun."""
