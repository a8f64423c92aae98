"""Model evaluation as DataFrames: curves, confusion metrics, bootstrap and tests."""
