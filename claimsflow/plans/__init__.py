"""The claims data model as pure DataFrame transformations. Nothing here writes a table."""
