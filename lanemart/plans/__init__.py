"""Idempotent batch jobs that combine operators and write the results."""
