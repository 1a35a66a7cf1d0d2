"""Structured Streaming jobs that incrementally update tables as sightings and deals arrive."""
