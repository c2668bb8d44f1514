"""Readers of the raw feed, the landing-folder audit and the snapshot sinks."""
