"""Table sinks that support overwrites by date range or upserts by key."""
