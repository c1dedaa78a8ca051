"""Storage for job state: shared folders, checkpoints and persisted Parquet tables."""
