"""Spark SQL column expressions used across jobs."""
