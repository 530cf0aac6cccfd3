"""Test marts that have no exact SQL definition, plus edge cases for some SQL-defined marts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from claimsflow.marts import adherence, claims, drug_use, networks, opioids, queries
from tests.brute_force import components, group_rows
from tests.builders import make_fact_df
from tests.comparison import collect_records, collect_sorted_tuples

OPIOID = {"is_opioid": True, "drug_class": "Opioid"}
SEDATIVE = {"drug_class": "Benzodiazepine"}
MAX_INT = 2**31 - 1


def opioid_rows(fills):
    return [fill for fill in fills if fill["is_opioid"] and fill["patient_id"]]


def expected_groups(fills):
    edges = [
        (("patient", f["patient_id"]), ("prescriber", f["prescriber_id"]))
        for f in fills
    ]
    roots = components(edges)
    sizes = Counter((root, node_type) for (node_type, _), root in roots.items())
    return sorted(
        (node_id, root[1], sizes[root, "patient"], sizes[root, "prescriber"])
        for (node_type, node_id), root in roots.items()
        if node_type == "patient"
    )


def test_network_groups_match_brute_force_components(spark, data_dir, fills):
    result_df = queries.opioid_network_groups(spark, data_dir)
    assert collect_sorted_tuples(result_df) == expected_groups(opioid_rows(fills))


def test_patient_and_prescriber_with_same_id_are_distinct_nodes(spark):
    rng = Random(3)
    fills = [
        OPIOID
        | {
            "patient_id": str(rng.randrange(90)),
            "prescriber_id": str(rng.randrange(90)),
        }
        for _ in range(110)
    ]
    assert collect_sorted_tuples(
        networks.opioid_network_groups(make_fact_df(spark, fills))
    ) == expected_groups(fills)


def test_risk_propagation_matches_reference_implementation(spark, data_dir, fills):
    by_patient = group_rows(opioid_rows(fills), lambda fill: fill["patient_id"])
    by_prescriber = group_rows(opioid_rows(fills), lambda fill: fill["prescriber_id"])

    def distinct(group, column):
        return {fill[column] for fill in group} - {None}

    def mean(group, scores, column):
        return sum(scores[fill[column]] for fill in group) / len(group)

    seeds = {
        patient: len(distinct(group, "prescriber_id")) > 1
        or len(distinct(group, "pharmacy_id")) > 1
        for patient, group in by_patient.items()
    }
    patient_scores = seeds
    for _ in range(10):
        prescriber_scores = {
            prescriber: mean(group, patient_scores, "patient_id")
            for prescriber, group in by_prescriber.items()
        }
        patient_scores = {
            patient: (seeds[patient] + mean(group, prescriber_scores, "prescriber_id"))
            / 2
            for patient, group in by_patient.items()
        }
    patients_by_prescriber = {
        prescriber: distinct(group, "patient_id")
        for prescriber, group in by_prescriber.items()
    }
    assert collect_sorted_tuples(queries.opioid_risk_propagation(spark, data_dir)) == [
        (
            prescriber,
            len(patients_by_prescriber[prescriber]),
            sum(seeds[p] for p in patients_by_prescriber[prescriber]),
            pytest.approx(prescriber_scores[prescriber]),
        )
        for prescriber in sorted(prescriber_scores)
    ]


def test_approx_patient_reach_is_within_tolerance_of_exact_counts(
    spark, data_dir, fills
):
    patients_by_group = defaultdict(list)
    for fill in fills:
        day = fill["fill_date_parsed"]
        if day and fill["patient_id"] and fill["drug_class"]:
            for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
                patients_by_group[fill["drug_class"], period].append(fill["patient_id"])
    assert collect_sorted_tuples(queries.approx_patient_reach(spark, data_dir)) == [
        (*key, len(patients), pytest.approx(len(set(patients)), rel=0.05, abs=2))
        for key, patients in sorted(patients_by_group.items())
    ]


def test_cost_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, data_dir, fills
):
    paid_fills = [
        f
        for f in fills
        if f["reject_code"] is None and f["plan_paid_amount"] is not None
    ]
    groups = group_rows(paid_fills, lambda fill: (fill["drug_class"], fill["channel"]))
    actual = collect_records(queries.approx_cost_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        amounts = sorted(
            f["plan_paid_amount"] for f in groups[row["drug_class"], row["channel"]]
        )
        assert row["paid_fills"] == len(amounts)
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            amount, size = row[column], len(amounts)
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert (
                min(abs(rank - quantile * size) for rank in ranks) <= 0.002 * size + 1
            )


def test_audit_sample_is_stratified_and_weighted_by_pharmacy(spark, data_dir, fills):
    eligible_fills = {
        f["fill_id"]: f for f in fills if f["reject_code"] is None and f["pharmacy_id"]
    }
    eligible_counts = Counter(fill["pharmacy_id"] for fill in eligible_fills.values())
    sample = collect_sorted_tuples(queries.claim_audit_sample(spark, data_dir))
    assert len({row[0] for row in sample}) == len(sample)
    assert Counter(row[1] for row in sample) == {
        pharmacy: min(n, 20) for pharmacy, n in eligible_counts.items()
    }
    for fill_id, pharmacy, amount, stratum_size, weight in sample:
        fill = eligible_fills[fill_id]
        assert (pharmacy, amount) == (fill["pharmacy_id"], fill["plan_paid_amount"])
        assert (stratum_size, weight) == (
            eligible_counts[pharmacy],
            stratum_size / min(stratum_size, 20),
        )


def test_audit_sample_is_deterministic_and_uniform(spark):
    fact = make_fact_df(
        spark, [{"pharmacy_id": f"PH{index % 50}"} for index in range(5000)]
    )
    sample = collect_sorted_tuples(claims.claim_audit_sample(fact))
    assert sample == collect_sorted_tuples(
        claims.claim_audit_sample(fact.repartition(7))
    )
    assert sample != collect_sorted_tuples(claims.claim_audit_sample(fact, seed=1))
    assert 0.45 < sum(row[0] < "F002500" for row in sample) / len(sample) < 0.55


def test_early_refills_carry_forward_within_calendar_year(spark):
    supply_by_day = {"2025-10-03": 10, "2025-10-05": 10, "2025-12-27": MAX_INT}
    fact = make_fact_df(
        spark,
        [{"day": day, "days_supply": supply} for day, supply in supply_by_day.items()],
    )
    expected = ("P1", "Statin", 2025, 3, 90, 25, 25 / 90)
    assert collect_sorted_tuples(adherence.adherence_days_covered(fact)) == [expected]


def test_gap_of_exactly_30_days_continues_episode(spark):
    days = ["2025-01-01", "2025-02-01", "2025-03-05"]
    fact = make_fact_df(spark, [{"day": day, "days_supply": 1} for day in days])
    episodes = adherence.therapy_episodes(fact).select(
        "first_fill_day", "fills", "episode_days"
    )
    assert collect_sorted_tuples(episodes) == [
        (date(2025, 1, 1), 2, 32),
        (date(2025, 3, 5), 1, 1),
    ]


def test_rolling_review_uses_89_day_lookback(spark):
    visits = {"2025-01-01": "DR1", "2025-03-31": "DR2", "2025-04-01": "DR2"}
    fact = make_fact_df(
        spark,
        [
            OPIOID | {"day": day, "prescriber_id": prescriber}
            for day, prescriber in visits.items()
        ],
    )
    counts = [
        row[2:] for row in collect_sorted_tuples(opioids.opioid_rolling_review(fact))
    ]
    assert counts == [(1, 1, 1, False), (2, 2, 1, True), (2, 1, 1, False)]


def test_overlap_handles_max_days_supply_without_row_explosion_or_overflow(spark):
    fills = [OPIOID | {"day": "2025-01-01"}, SEDATIVE | {"day": "2025-01-03"}]
    fact = make_fact_df(spark, [fill | {"days_supply": MAX_INT} for fill in fills])
    expected = ("P1", MAX_INT - 2, date(2025, 1, 3), MAX_INT - 2)
    assert collect_sorted_tuples(opioids.opioid_sedative_overlap(fact)) == [expected]


@pytest.mark.parametrize(("baskets", "found"), [(4000, 1), (4001, 0)])
def test_min_support_threshold_is_inclusive(spark, baskets, found):
    statins = [{"patient_id": f"P{index}"} for index in range(baskets)]
    fact = make_fact_df(spark, statins + [fill | OPIOID for fill in statins[:4]])
    assert drug_use.co_dispensed_classes(fact).count() == found
