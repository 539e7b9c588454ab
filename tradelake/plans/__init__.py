"""End-to-end jobs: ingest, backfill, publish reports and histories, serve requests."""
