"""Output sinks: atomically published Parquet tables, views, storage layouts and scratch space."""
