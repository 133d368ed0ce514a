"""Relational operators of the pipeline: cursor paging, validation, merge, aggregation, checks."""
