"""Streaming and incremental jobs that update stored tables as incidents arrive."""
