"""Tick data sources: stored tables, historical replays and a live Kafka broker."""
