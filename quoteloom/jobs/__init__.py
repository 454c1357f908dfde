"""Idempotent batch jobs that write datasets. Reruns do not create duplicate rows."""
