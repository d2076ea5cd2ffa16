"""Structured Streaming jobs: the same validations and aggregations as the batch
jobs, kept current as landing files arrive, with checkpoints for restarts."""
