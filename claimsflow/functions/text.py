"""String normalization and hashing expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from claimsflow.functions.expressions import quoted

# Delimiter between tracked column values in a row hash.
HASH_SEPARATOR = "||"


def normalized_name(column: str) -> Column:
    """Trim and lowercase a name, returning null if the result is empty."""
    return expr(f"nullif(lower(trim({quoted(column)})), '')")


def row_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the column values, skipping nulls.

    ``(x, null)`` and ``(null, x)`` collide, so use it to label versions, not for change detection.
    """
    values = ", ".join(f"string({quoted(column)})" for column in columns)
    return expr(f"sha2(concat_ws('{HASH_SEPARATOR}', {values}), 256)")
