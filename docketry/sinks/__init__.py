"""Output sinks: files with caller-specified names, and Parquet tables that are upserted by key."""
