"""Idempotent batch jobs that write tables. Rerunning a job with the same input produces the same tables."""
