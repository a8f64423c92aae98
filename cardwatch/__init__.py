"""cardwatch: card-fraud analytics on Spark DataFrames, Spark ML and Structured Streaming.

The package turns raw card payments, card and terminal dimensions, incident reports,
message-bus rows and flight records into prepared feature tables, fraud labels,
trained models, evaluation tables and live scores.  Every operator is a function from
DataFrames to DataFrames built from Spark's own expressions, so Catalyst can prune,
push down and plan the work on any cluster size.
"""

__version__ = "0.2.0"
