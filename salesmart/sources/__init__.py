"""Sources and sinks: landed Parquet, CSV exports (as files or as a table of lines),
and stored, published warehouse builds."""
