"""Structured Streaming jobs that monitor a pipeline run as its files arrive."""
