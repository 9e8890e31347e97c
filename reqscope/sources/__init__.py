"""Sources and sinks: landed packets, bulk-insert JSON lines and stored tables."""
