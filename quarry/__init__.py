"""quarry: analytics jobs for station, sensor, log, forum, viewing, review, word and price data.

Every job is a function from DataFrames to a DataFrame, written with built-in Spark SQL
expressions so that Catalyst can push filters into scans, prune columns and fuse stages.
Streaming jobs run the same logic on Structured Streaming sources with checkpoints.
"""

__version__ = "0.1.0"
