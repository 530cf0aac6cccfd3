"""Reader for archived events in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession

from claimsflow.plans.events import parse_bodies
from claimsflow.schemas import EVENTS


def read_event_lines(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Parse each non-blank line into an event row, keeping malformed text in ``bad_line``.

    With ``strict``, a malformed line fails the read instead.
    """
    lines = spark.read.text(path).where(r"btrim(value, ' \t') != ''")
    parsed = parse_bodies(lines, "value")
    if strict:
        # Validate in a filter so that column pruning can't remove the check.
        parsed = parsed.where(
            "IF(is_event, true, raise_error('Malformed event line: ' || value))"
        )
    return parsed.selectExpr(*EVENTS.names, "IF(is_event, NULL, value) AS bad_line")
