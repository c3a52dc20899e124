"""Batch jobs that read named inputs and commit named outputs. Each is safe to stop and rerun."""
