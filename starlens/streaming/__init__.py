"""Continuous loading of landed award files with Structured Streaming."""
