"""End-to-end jobs over catalog tables: staging loads, mart refresh, daily runs and backfills."""
