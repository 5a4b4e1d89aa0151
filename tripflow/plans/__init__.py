"""Idempotent batch jobs. Each publishes to a `Store` in one commit and is a no-op once it has."""
