"""Models trained on the feeds to forecast GMV and flag purchases for review."""
