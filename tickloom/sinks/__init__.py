"""Idempotent output sinks. Any write can be retried after a failure without duplicating rows."""
