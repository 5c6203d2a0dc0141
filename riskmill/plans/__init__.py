"""Batch jobs that compose operators to read, validate and publish tables."""
