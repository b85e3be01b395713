"""Trip data sources: message brokers, retained logs, CSV directories and Parquet tables."""
