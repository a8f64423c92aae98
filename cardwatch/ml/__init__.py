"""Spark ML pipelines: calendar encoding, scaling, classifiers and regressions."""
