"""Structured Streaming jobs that incrementally update monitoring tables. Each resumes from its own checkpoint."""
