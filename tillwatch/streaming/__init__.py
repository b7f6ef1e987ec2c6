"""Structured Streaming jobs. Each resumes from its checkpoint and writes results exactly once."""
