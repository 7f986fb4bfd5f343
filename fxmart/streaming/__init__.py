"""Structured Streaming jobs that keep staging and the mart current as rows and files arrive."""
