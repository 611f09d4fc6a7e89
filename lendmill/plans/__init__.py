"""Orchestration jobs: the warehouse build and the end-to-end workflow from ingestion to scoring."""
