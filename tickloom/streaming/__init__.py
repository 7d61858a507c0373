"""Structured Streaming jobs. Each takes a source and a working directory, from which it resumes on restart."""
