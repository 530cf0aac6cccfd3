"""Strict parsing of a string column expected to contain a single JSON object."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    expr,
    from_json,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from claimsflow.functions.expressions import quoted
from claimsflow.schemas import TEXT, schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Random, so the input cannot forge the sentinel and close the wrapper array early.
_END_SENTINEL = uuid.uuid4().hex


def with_json_object(
    df: DataFrame, json_col: str, json_schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``; null unless it is exactly one JSON object.

    A field that is missing or does not match the schema is null, without affecting other fields.
    """
    # ``from_json`` ignores content after the first value. Wrap the input in an array to detect it.
    wrapped = concat(
        lit("["), col(quoted(json_col)), lit(f',{{"_end":"{_END_SENTINEL}"}}]')
    )
    elements = from_json(
        wrapped, ArrayType(schema(json_schema, _end=TEXT)), _STRICT_JSON_OPTIONS
    )
    is_single_object = expr(
        f"size(_elements) = 2 AND _elements[1]._end = '{_END_SENTINEL}'"
    )
    # The generator blocks predicate pushdown, so the JSON is parsed once rather than once per use.
    return (
        df.withColumn("_elements", explode_outer(array(elements)))
        .withColumn(
            output_col, when(is_single_object, expr("_elements[0]").dropFields("_end"))
        )
        .drop("_elements")
    )
