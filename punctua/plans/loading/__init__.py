"""Jobs that ingest facts and keep working tables up to date."""
