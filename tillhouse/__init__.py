"""Spark jobs for ingesting, validating and reporting on a retail chain's data."""
