"""Sources and sinks: landed JSON files, Parquet tables and the layer catalog."""
