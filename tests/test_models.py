"""Tests for model accuracy on holdout data and the absence of target leakage."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from claimsflow.catalog import QUERIES
from claimsflow.models import queries
from claimsflow.models.anomalies import claim_anomaly_scores
from claimsflow.models.lapses import refill_lapse_risk
from claimsflow.models.rejections import reject_risk
from claimsflow.models.spend import forecast_spend
from claimsflow.plans.layers import Layers
from claimsflow.session import checkpoint
from tests.brute_force import area_under_roc, group_rows
from tests.builders import make_fact_df, make_df
from tests.comparison import run_queries, collect_sorted_tuples

NEW_YEAR = date(2025, 1, 1)
MIDYEAR = date(2025, 7, 1)
FIRST_HALF = "date_key < 20250701"


@pytest.fixture(scope="module")
def fact(spark, sample_dir):
    return checkpoint(Layers(spark, sample_dir).fact)


def to_indexed_pandas(df):
    return (
        df.toArrow()
        .to_pandas()
        .set_index(df.columns[0], verify_integrity=True)
        .sort_index()
    )


def test_reject_risk_ranks_holdout_claims_without_target_leakage(fact):
    scored = to_indexed_pandas(reject_risk(fact, NEW_YEAR))
    assert len(scored) == fact.where("date_key >= 20250101").count()
    assert area_under_roc(scored.rejected, scored.risk) >= 0.62
    assert 0.7 <= scored.risk.mean() / scored.rejected.mean() <= 1.3

    outcome_cols = (
        "reject_code",
        "copay_amount",
        "plan_paid_amount",
        "total_paid_amount",
    )
    masked_df = fact.withColumns(
        {c: expr(f"IF(date_key < 20250101, {c}, NULL)") for c in outcome_cols}
    )
    assert np.allclose(
        to_indexed_pandas(reject_risk(masked_df, NEW_YEAR)).risk, scored.risk
    )


def test_lapse_risk_ranks_fills_without_future_data_leakage(fact):
    scored = to_indexed_pandas(refill_lapse_risk(fact, 2025))
    assert scored.risk.between(0, 1).all()
    assert area_under_roc(scored.lapsed, scored.risk) >= 0.65

    first_half_scored = to_indexed_pandas(
        refill_lapse_risk(fact.where(FIRST_HALF), 2025)
    )
    assert np.allclose(first_half_scored.risk, scored.risk[first_half_scored.index])


def test_lapse_label_counts_refill_on_deadline_but_ignores_same_day_fill(spark):
    days = [
        "2025-01-01",
        "2025-02-15",
        "2025-02-15",
        "2025-04-02",
        "2025-11-16",
        "2025-11-17",
    ]
    ineligible = [
        {"drug_class": None},
        {"patient_id": None},
        {"days_supply": 0},
        {"reject_code": "R"},
    ]
    scored_df = refill_lapse_risk(
        make_fact_df(spark, [{"day": day} for day in days] + ineligible), 2025
    )
    assert [lapsed for _, lapsed, _ in collect_sorted_tuples(scored_df)] == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_spend_forecast_beats_mean_baseline_without_future_data_leakage(fact):
    forecast = to_indexed_pandas(forecast_spend(fact, MIDYEAR))
    log_actual = np.log1p(forecast.actual_spend.astype(float))
    rmsle = np.sqrt(np.mean((log_actual - np.log1p(forecast.predicted_spend)) ** 2))
    assert rmsle <= 0.75 * log_actual.std(ddof=0)

    history_only_forecast = to_indexed_pandas(
        forecast_spend(fact.where(FIRST_HALF), MIDYEAR)
    )
    assert np.allclose(history_only_forecast.predicted_spend, forecast.predicted_spend)


def test_actual_spend_covers_six_months_and_is_non_negative(spark):
    fills = [
        *(
            {"day": day}
            for day in ("2025-06-30", "2025-07-01", "2025-12-31", "2026-01-01")
        ),
        {"patient_id": "refunded"},
        {
            "patient_id": "refunded",
            "day": "2025-08-01",
            "plan_paid_amount": Decimal(-5),
        },
        {"patient_id": "newcomer", "day": "2025-08-01"},
    ]
    forecast_df = forecast_spend(make_fact_df(spark, fills), MIDYEAR)
    assert collect_sorted_tuples(forecast_df) == [("P1", 20, 0.0), ("refunded", 0, 0.0)]


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    rng = Random(0)

    def make_normal_fill():
        cost = Decimal(rng.randrange(2800, 3200)) / 100
        return {"ingredient_cost": cost, "quantity_dispensed": 30, "channel": "retail"}

    anomalies = {
        "price": {"ingredient_cost": Decimal(3000)},
        "quantity": {"quantity_dispensed": 900, "ingredient_cost": Decimal(900)},
        "supply": {
            "days_supply": 900,
            "quantity_dispensed": 900,
            "ingredient_cost": Decimal(900),
        },
        "prescriber": {"prescriber_id": "DR2"},
        "pharmacy": {"pharmacy_id": "PH2"},
    }
    fills = [
        make_normal_fill() | overrides | {"fill_id": reason}
        for reason, overrides in anomalies.items()
    ]
    fills += [make_normal_fill() for _ in range(300)] + [
        make_normal_fill() | {"ingredient_cost": None}
    ]
    scored_df = claim_anomaly_scores(
        make_fact_df(spark, fills),
        make_df(spark, "ndc string, awp_unit_price int", [("statin", 30)]),
        make_df(
            spark,
            "prescriber_id string, specialty string, state string",
            [("DR1", "Cardiology", "OH"), ("DR2", "Dentistry", "OH")],
        ),
        make_df(
            spark,
            "pharmacy_id string, channel string, state string",
            [("PH1", "retail", "OH"), ("PH2", "retail", "NM")],
        ),
    )
    top_df = scored_df.where("anomaly_rank <= 5").select("fill_id", "main_reason")
    assert collect_sorted_tuples(top_df) == sorted(
        (reason, reason) for reason in anomalies
    )
    assert collect_sorted_tuples(scored_df.select("anomaly_rank")) == [
        (n + 1,) for n in range(len(fills))
    ]


def test_price_score_changes_smoothly_with_drug_claim_count(spark):
    normal_fill = {"ingredient_cost": Decimal(30), "quantity_dispensed": 30}
    high_cost_fills = [
        normal_fill | {"ndc": str(n), "ingredient_cost": Decimal(60)}
        for n in (1, 29, 30, 31)
    ]
    scored_df = claim_anomaly_scores(
        make_fact_df(
            spark,
            [normal_fill] * 500
            + [fill for fill in high_cost_fills for _ in range(int(fill["ndc"]))],
        ),
        make_df(spark, "ndc string, awp_unit_price int", []),
        make_df(spark, "prescriber_id string, specialty string, state string", []),
        make_df(spark, "pharmacy_id string, channel string, state string", []),
    )
    scores = dict(
        collect_sorted_tuples(scored_df.select("ndc", "price_score").distinct())
    )
    assert (
        scores["1"]
        > 5
        > scores["29"]
        > scores["30"]
        > scores["31"]
        > scores["29"] - 0.1
    )


@pytest.fixture(scope="module")
def results(spark, data_dir):
    models = {name: query for name, query in QUERIES.items() if hasattr(queries, name)}
    return {
        name: future.result()
        for name, future in run_queries(spark, models, data_dir).items()
    }


@pytest.fixture(scope="module")
def paid_by_patient(fills):
    paid_fills = [
        fill for fill in fills if fill["reject_code"] is None and fill["patient_id"]
    ]
    return group_rows(paid_fills, lambda fill: fill["patient_id"])


def total_spend(fills):
    return max(sum(fill["plan_paid_amount"] or 0 for fill in fills), 0)


def test_all_scores_are_finite(results, fills):
    assert results["claim_anomaly_scores"].num_rows == len(fills)
    for scored in results.values():
        assert np.isfinite(scored.to_pandas().select_dtypes("number")).all(axis=None)


def test_rejection_labels_match_ground_truth(results, fills):
    holdout_fills = [fill for fill in fills if (fill["date_key"] or 0) >= 20250101]
    expected = sorted(
        (fill["fill_id"], fill["reject_code"] is not None) for fill in holdout_fills
    )
    assert collect_sorted_tuples(results["reject_risk_model"].drop("risk")) == expected


def test_lapse_labels_match_ground_truth(results, paid_by_patient):
    expected = []
    for patient_fills in paid_by_patient.values():
        eligible = [
            f
            for f in patient_fills
            if f["date_key"] and f["drug_class"] and f["days_supply"]
        ]
        for class_fills in group_rows(
            eligible, lambda fill: fill["drug_class"]
        ).values():
            days = [fill["fill_date_parsed"].date() for fill in class_fills]
            for fill, day in zip(class_fills, days):
                deadline = day + timedelta(fill["days_supply"] + 15)
                if day.year == deadline.year == 2025:
                    expected.append(
                        (fill["fill_id"], not any(day < d <= deadline for d in days))
                    )
    assert collect_sorted_tuples(results["refill_lapse_model"].drop("risk")) == sorted(
        expected
    )


def test_actual_spend_matches_ground_truth(results, paid_by_patient):
    expected = sorted(
        (
            patient_id,
            total_spend(
                f for f in patient_fills if 20250701 <= (f["date_key"] or 0) < 20260101
            ),
        )
        for patient_id, patient_fills in paid_by_patient.items()
        if any(
            fill["date_key"] and fill["date_key"] < 20250701 for fill in patient_fills
        )
    )
    assert (
        collect_sorted_tuples(results["patient_spend_forecast"].drop("predicted_spend"))
        == expected
    )
