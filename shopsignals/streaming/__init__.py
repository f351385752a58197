"""Structured Streaming jobs that publish signals and incrementally update tables."""
