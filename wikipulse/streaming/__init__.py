"""Structured Streaming jobs: the speed layer and the archive delivery stream."""
