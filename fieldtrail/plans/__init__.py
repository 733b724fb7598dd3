"""Batch jobs: each takes input and output paths, runs operators and publishes tables."""
