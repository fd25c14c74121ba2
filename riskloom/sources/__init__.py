"""Data sources and sinks: extracts, warehouse and database tables, and Parquet tables with atomic commits."""
