"""Structured Streaming jobs: the same operators applied to tables read as streams."""
