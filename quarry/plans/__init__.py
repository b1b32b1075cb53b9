"""Batch jobs, one module per subject area. Each job maps input DataFrames to a result
DataFrame; ``*_from_tables`` functions read the project's tables from a folder and run
the job with its default parameters."""
