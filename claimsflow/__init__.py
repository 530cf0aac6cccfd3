"""Prescription-claims analytics on Spark, from raw feeds to a star schema and its marts."""

__version__ = "0.1.0"
