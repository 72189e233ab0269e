"""Streaming and incremental jobs that keep the derived tables current."""
