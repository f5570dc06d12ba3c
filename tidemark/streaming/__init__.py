"""Structured Streaming jobs that keep the clean tables current as feed files arrive."""
