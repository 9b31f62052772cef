"""Jobs that modify a warehouse: ingestion, seeding, model runs, merges, maintenance, publishing."""
