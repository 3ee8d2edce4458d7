"""Streaming and incremental jobs over observation deliveries."""
