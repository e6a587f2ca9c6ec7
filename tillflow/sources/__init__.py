"""Sources and sinks: Parquet tables, CSV exports and the column descriptor."""
