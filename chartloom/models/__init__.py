"""The ten staging, clinical and reporting models, with descriptions and data quality checks."""
