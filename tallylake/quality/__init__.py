"""Data quality checks for the feeds and silver. Checks report issues; only the quarantine filters out rows."""
