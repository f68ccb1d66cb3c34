"""Structured Streaming jobs: visits ingest, running queue and workload
tables, score enrichment and project status updates."""
