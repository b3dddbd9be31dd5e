"""Lazy transformations from the raw feeds to silver and gold. Nothing here writes to a layer."""
