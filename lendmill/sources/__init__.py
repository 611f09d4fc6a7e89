"""Data ingestion and storage, including entity schemas, staging views and warehouse tables."""
