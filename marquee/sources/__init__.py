"""Sources and sinks: input tables, raw JSON snapshots, API responses,
dated Parquet outputs and published tables."""
