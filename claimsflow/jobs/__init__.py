"""Idempotent batch jobs that read sources or stored tables and write output tables."""
