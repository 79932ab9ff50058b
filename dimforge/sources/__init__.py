"""Reading and writing: declared schemas, scans, sinks, table layouts and
period-partitioned tables."""
