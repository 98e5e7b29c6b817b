"""Batch jobs: full loads, incremental merges, ratings ingestion and exports."""
