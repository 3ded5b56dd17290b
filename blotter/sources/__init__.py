"""Read incidents from tables, CSV exports and zip archives, and publish results."""
