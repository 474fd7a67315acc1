"""Structured Streaming for the live feed: feed delivery and replay, watermarked cleaning, window
scoring, and the scoring job with its checkpointed sinks."""
