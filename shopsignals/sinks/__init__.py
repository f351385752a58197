"""Idempotent sinks: replaying a batch does not duplicate its rows."""
