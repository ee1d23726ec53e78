"""Individual steps of the enrichment pipeline.

Each job runs a single step on the full tables and returns its inputs alongside its output. Use these jobs
to trace how a row's values were derived.
"""
