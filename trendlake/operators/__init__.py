"""Generic, schema-agnostic DataFrame transformations with no chart-specific logic."""
