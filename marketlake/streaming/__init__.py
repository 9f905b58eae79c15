"""Structured Streaming jobs: inbox ingest, backfill load, snapshot refresh, live slot statistics."""
