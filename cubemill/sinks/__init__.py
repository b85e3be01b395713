"""Output sinks: Parquet tables with idempotent writes, cube tables and Cassandra."""
