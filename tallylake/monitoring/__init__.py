"""Volume, timeliness and revenue monitors. Their windows run over daily or hourly aggregates, not raw events."""
