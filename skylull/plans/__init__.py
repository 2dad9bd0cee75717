"""Batch jobs that read inputs, run analyses and store their results."""
