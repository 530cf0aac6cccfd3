"""Views over the patient snapshots and the SCD Type 2 history built from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from claimsflow.functions.expressions import aliased_exprs
from claimsflow.functions.masking import mask_default, mask_partial
from claimsflow.operators.history import (
    START_COLUMN,
    ScdConfig,
    classify_snapshots,
    join_as_of,
)
from claimsflow.operators.joins import lookup

PATIENT_SCD_CONFIG = ScdConfig(key="patient_id", tracked=("plan_id", "state"))


def mask_patients(patients: DataFrame) -> DataFrame:
    """Mask patient names except for the initial, and fully mask birth dates."""
    return patients.withColumns(
        {
            "first_name": mask_partial("first_name"),
            "last_name": mask_partial("last_name"),
            "date_of_birth": mask_default("date_of_birth"),
        }
    )


def snapshot_metrics(
    snapshots: DataFrame, scd_config: ScdConfig = PATIENT_SCD_CONFIG
) -> DataFrame:
    """Compute load metrics per snapshot, as if merged into the history in chronological order."""
    projected = snapshots.select(scd_config.key, scd_config.time, *scd_config.tracked)
    change_counts = (
        classify_snapshots(projected, scd_config)
        .groupBy(scd_config.time)
        .agg(
            *aliased_exprs(
                new_patients="count_if(change_type = 'new')",
                changed_patients="count_if(change_type = 'changed')",
                unchanged_patients="count_if(change_type = 'unchanged')",
                rows_inserted="count_if(change_type != 'unchanged')",
            )
        )
    )
    raw_counts = snapshots.groupBy(scd_config.time).agg(
        *aliased_exprs(raw_rows="count(*)")
    )
    # The unpartitioned window covers only one row per snapshot, regardless of patient count.
    running_window = Window.orderBy(scd_config.time)
    present_count = expr("rows_inserted + unchanged_patients")
    return lookup(
        raw_counts, change_counts, scd_config.time, must_match=True
    ).withColumns(
        {
            "absent_patients": F.sum("new_patients").over(running_window)
            - present_count,
            "history_rows": F.sum("rows_inserted").over(running_window),
        }
    )


def plan_change_history(history: DataFrame) -> DataFrame:
    """Return every plan change, including changes to or from a null plan."""
    window_sql = f"OVER (PARTITION BY patient_id ORDER BY {START_COLUMN})"
    return (
        history.selectExpr(
            "patient_id",
            f"{START_COLUMN} AS changed_at",
            f"lag(plan_id) {window_sql} AS old_plan_id",
            "plan_id AS new_plan_id",
            f"row_number() {window_sql} AS version",
        )
        .where("version > 1 AND old_plan_id IS DISTINCT FROM new_plan_id")
        .drop("version")
    )


def fills_as_of_patient(fills: DataFrame, history: DataFrame) -> DataFrame:
    """Return each fill's billed plan alongside the patient's plan and state as of the fill date."""
    claims = fills.select("fill_id", "patient_id", "plan_id", "fill_date_parsed")
    return join_as_of(claims, history, "patient_id", "fill_date_parsed").selectExpr(
        "fill_id",
        "patient_id",
        "plan_id AS claim_plan_id",
        f"version.{START_COLUMN} AS version_start",
        "version.plan_id AS version_plan_id",
        "version.state AS version_state",
        "plan_id != version.plan_id AS plan_differs",
    )
