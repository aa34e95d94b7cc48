"""Recipe catalog management: versioning, upserts, backfills and lake maintenance."""
