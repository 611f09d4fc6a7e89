"""SQL serving layer for analysts and tools: lookup functions over published tables and customer PII masking."""
