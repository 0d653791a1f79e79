"""Structured Streaming jobs over ad export drops that land as files, in any order."""
