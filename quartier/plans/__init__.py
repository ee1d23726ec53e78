"""Predefined batch jobs.

Each job takes a SparkSession and a data directory (see ``quartier.sources.tables``) and returns a DataFrame.
Jobs that write results also take an ``output`` location, which defaults to scratch space. Each group of jobs
has a companion ``*_sql`` module with equivalent DuckDB queries, which the tests use as a reference.
"""
