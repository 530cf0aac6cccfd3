"""Prediction and scoring models built on the gold fact table with Spark ML or aggregations."""
