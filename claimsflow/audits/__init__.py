"""Data quality and load audits. They report findings and never fail a run."""
