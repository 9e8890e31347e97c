"""Jobs: ingest, export, delivery, maintenance and the registered queries."""
