"""Turn marketplace change feeds into current-state tables and daily revenue on Spark."""
