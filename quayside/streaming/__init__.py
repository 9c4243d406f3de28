"""Structured Streaming jobs that incrementally update tables and responses as files arrive."""
