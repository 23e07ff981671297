"""Incremental jobs on Structured Streaming: the rating matrix, the catalogue, daily activity."""
