"""Helpers for building columns from SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote and escape a column or table name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build a column per keyword: ``aliased_exprs(fills="count(*)")`` is ``count(*) AS fills``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
