"""Idempotent batch jobs that compose the transformations and write the lake's layers."""
