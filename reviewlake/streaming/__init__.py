"""Structured Streaming jobs: reviews and feed deliveries read as streams,
with checkpointed progress so a restart neither loses nor repeats input."""
