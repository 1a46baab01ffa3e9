"""Jobs that read and write the store: upserts, backfills, the aggregation
cycle and the snapshot refresh."""
