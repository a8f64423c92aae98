"""End-to-end jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the input tables, reads
what it needs with declared schemas, writes what it is meant to write under the
session's output folder and returns its result as a DataFrame.
"""
