"""Structured Streaming jobs that stage feeds as their files arrive."""
