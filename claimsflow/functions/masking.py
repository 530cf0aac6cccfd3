"""PII masking functions. Both preserve nulls."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat, isnotnull, length, lit, right, substring, when

# Placeholders for masked names and dates.
NAME_PADDING = "XXXXXXX"
MASKED_DATE = date(1900, 1, 1)


def mask_partial(
    column: str, prefix: int = 1, padding: str = NAME_PADDING, suffix: int = 0
) -> Column:
    """Mask all but the first ``prefix`` and last ``suffix`` characters, hiding the original length.

    The suffix is omitted if it would reveal the entire value.
    """
    suffix_length = when(length(column) > prefix + suffix, suffix).otherwise(0)
    return concat(
        substring(column, 1, prefix), lit(padding), right(column, suffix_length)
    )


def mask_default(column: str, shown: object = MASKED_DATE) -> Column:
    """Replace every non-null value with the constant ``shown``."""
    return when(isnotnull(column), lit(shown))
