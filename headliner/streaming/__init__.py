"""Incremental ingestion of article dumps as they land."""
