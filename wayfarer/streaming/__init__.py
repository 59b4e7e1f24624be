"""Incremental session ingestion and running cohort counts."""
