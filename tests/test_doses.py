from datetime import date
from decimal import Decimal

import pytest

from claimsflow.marts.doses import opioid_daily_dose
from tests.builders import make_fact_df, make_df
from tests.comparison import collect_sorted_tuples

# Synthetic test values, not real conversion factors.
FACTORS = [
    ("ten", "1"),
    ("ten", "1.5"),
    ("half", "0.25"),
    ("patch", "2"),
    ("close", "1"),
]
STRENGTHS = {
    "ten": "10 mg",
    "half": "0.5mg",
    "patch": "25 mcg",
    "unlisted": "5 mg",
    "close": "0.004999999 mg",
}


def make_opioid_fill(ndc, quantity, days, day="2025-03-01", **overrides):
    fields = {
        "ndc": ndc,
        "quantity_dispensed": quantity,
        "days_supply": days,
        "day": day,
    }
    return fields | {"is_opioid": True} | overrides


def compute_daily_doses(spark, *fills, **options):
    drugs = make_df(spark, "ndc string, strength string", STRENGTHS.items())
    factors = make_df(spark, "ndc string, factor string", FACTORS)
    return collect_sorted_tuples(
        opioid_daily_dose(make_fact_df(spark, fills), drugs, factors, **options)
    )


@pytest.mark.parametrize(
    "limit, high_days", [(90, 3 + 2), (Decimal("90.01"), 0), (30, 17 + 2)]
)
def test_sums_overlapping_fills_and_reports_earliest_peak(spark, limit, high_days):
    fill_60_mme = make_opioid_fill("ten", 40, 10)
    fill_30_mme = make_opioid_fill("ten", 20, 10, "2025-03-08T23:59:59")
    fill_90_mme = make_opioid_fill("ten", 12, 2, "2025-12-31")
    assert compute_daily_doses(
        spark, fill_60_mme, fill_30_mme, fill_90_mme, dose_limit=limit
    ) == [("P1", 3, 0, 90, date(2025, 3, 8), high_days)]


def test_rounds_each_dose_once_using_half_up(spark):
    midpoint_fills = [make_opioid_fill("half", 1, 1)] * 2
    below_midpoint_fill = make_opioid_fill("close", 3, 3, patient_id="P2")
    assert compute_daily_doses(spark, *midpoint_fills, below_midpoint_fill) == [
        ("P1", 2, 0, Decimal("0.26"), date(2025, 3, 1), 0),
        ("P2", 1, 0, 0, date(2025, 3, 1), 0),
    ]


def test_counts_unrated_fills_and_excludes_ineligible_fills(spark):
    unrated_fills = [make_opioid_fill(ndc, 1, 1) for ndc in ("patch", "unlisted", None)]
    invalid_supplies = [(0, 1), (-1, 1), (1, 0), (None, 1), (1, None)]
    unrated_fills += [
        make_opioid_fill("ten", quantity, days) for quantity, days in invalid_supplies
    ]
    exclusions = {
        "reject_code": "70",
        "is_opioid": None,
        "patient_id": None,
        "fill_date_parsed": None,
    }
    excluded_fills = [
        make_opioid_fill("ten", 1, 1, **{field: value})
        for field, value in exclusions.items()
    ]
    assert compute_daily_doses(spark, *unrated_fills, *excluded_fills) == [
        ("P1", 0, 8, None, None, 0)
    ]


def test_max_days_supply_is_not_truncated_or_exploded(spark):
    max_int = 2**31 - 1
    assert compute_daily_doses(
        spark, make_opioid_fill("ten", max_int, max_int), dose_limit=15
    ) == [("P1", 1, 0, 15, date(2025, 3, 1), max_int)]
