"""Jobs that ingest CSV exports into tables and keep those tables up to date."""
