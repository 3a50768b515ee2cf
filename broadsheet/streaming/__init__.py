"""Structured Streaming jobs that incrementally update profiles, features, scores and metrics."""
