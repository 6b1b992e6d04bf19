"""Declared schemas, schema-checked reads of the raw feeds, staging and append."""
