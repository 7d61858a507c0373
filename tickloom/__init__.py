"""Batch and streaming analytics for market price ticks, built on PySpark."""
