"""Incremental and streaming maintenance of the feeds."""
