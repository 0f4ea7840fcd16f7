"""Streaming jobs that consume new files or rows exactly once and keep derived tables up to date."""
