"""Edge-case tests that check queries on small synthetic inputs against hand-computed results."""

import json
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

import pytest

from claimsflow.catalog import QUERIES
from tests.builders import (
    DRUG_ROWS,
    PRESCRIBER_ROWS,
    claim,
    make_message,
    utc,
    write_sources,
)
from tests.comparison import run_queries, collect_sorted_tuples

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in range(1, 5))
LATER_TIMESTAMP = "2025-04-01T00:00:00"


@dataclass
class Example:
    """A query's source tables, the output ``columns`` to compare, and the expected rows."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def make_claims(columns: str, *values: tuple) -> list[dict]:
    """Build claims F0, F1, etc. from valid defaults, overriding the given columns."""
    return [claim(f"F{i}") | row for i, row in enumerate(rows(columns, *values))]


def make_snapshots(*values: tuple) -> list[dict]:
    snapshots = rows("snapshot_at patient_id plan_id state first_name", *values)
    return [row | {"snapshot_at": utc(row["snapshot_at"])} for row in snapshots]


def make_label_pulls(*pulls: list[tuple[str | None, str]]) -> list[dict]:
    """Build one response page per pull, a day apart, from (NDC, generic name) pairs."""
    pages = []
    for day, labels in enumerate(pulls, start=1):
        label_fields = [
            {"product_ndc": [ndc], "generic_name": [name]} for ndc, name in labels
        ]
        body = json.dumps({"results": [{"openfda": fields} for fields in label_fields]})
        pages.append((day, utc(f"2025-01-0{day}"), 0, 200, body))
    return rows("pull_id pulled_at page_skip http_status body", *pages)


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


LABEL_SOURCE_TABLES = {
    "drugs": rows(
        "ndc generic_name", ("1", " Alpha "), ("2", "alpha"), ("03", " "), ("4", "beta")
    ),
    "label_pages": make_label_pulls(
        [("1", "ALPHA"), ("3", " "), ("7", "beta!")],
        [(None, "alpha"), ("9", "alpha"), ("8", "Alpha")],
    ),
}

EXAMPLES = {
    "opioid_utilization_review": Example(
        {
            "fills_raw": make_claims(
                "patient_id ndc prescriber_id pharmacy_id reject_code fill_date",
                ("one place", "opioid", "DR1", "PH1"),
                ("one place", "opioid", "DR1", None),
                ("one place", "opioid", "DR9", "PH2"),
                ("one place", "statin", "DR2", "PH2"),
                ("two shops", "opioid", "DR1", "PH1"),
                ("two shops", "opioid", "DR1", "ph1", "70", None),
                (None, "opioid"),
            )
        },
        "patient_id opioid_fills prescriber_count pharmacy_count flagged",
        [("one place", 2, 1, 1, False), ("two shops", 2, 1, 2, True)],
    ),
    "generic_rate_trend": Example(
        {
            "drugs": rows(
                "ndc drug_class is_generic", ("g", "C", True), ("unflagged", "C")
            ),
            "fills_raw": make_claims(
                "ndc fill_date reject_code",
                ("g", "2025-01-31T23:59:59", "70"),
                ("unflagged", "2025-01-01"),
                ("g", "2025-02-01"),
                ("g", None),
                ("unlisted", "2025-01-01"),
            ),
        },
        "drug_class fill_month total_fills generic_fills generic_rate class_rate",
        [
            ("C", JAN, 2, 1, 0.5, 0.75),
            ("C", FEB, 1, 1, 1.0, 0.75),
            ("C", None, 1, 1, 1.0, 0.75),
            (None, JAN, 1, 0, 0.0, 0.0),
        ],
    ),
    "plan_cost_trend": Example(
        {
            "health_plans": rows(
                "plan_id payer", ("A", "Acme"), ("A", "Acme"), ("N", None)
            ),
            "fills_raw": make_claims(
                "plan_id fill_date plan_paid_amount reject_code",
                ("A", "2024-12-31", "10"),
                ("A", "2025-01-01", "-4"),
                ("A", "2025-02-01", "99", "70"),
                ("A", "2025-03-01", "7"),
                ("A", None, "99"),
                ("N", "2025-01-01", "n/a"),
                (None, "2025-02-01", "1"),
                ("unlisted", "2025-02-28", "2"),
            ),
        },
        "payer fill_month paid_fills plan_paid monthly_change",
        [
            ("Acme", date(2024, 12, 1), 1, 10, None),
            ("Acme", JAN, 1, -4, -14),
            ("Acme", MAR, 1, 7, None),
            (None, JAN, 1, None, None),
            (None, FEB, 2, 3, None),
        ],
    ),
    "reject_rate": Example(
        {
            "fills_raw": make_claims(
                "pharmacy_id reject_code fill_date",
                ("PH1", "70"),
                ("PH1", "70", None),
                ("PH1", "75"),
                ("PH1", ""),
                ("PH2", None),
                (None, "70"),
            )
        },
        "pharmacy_id reject_code rejected_claims total_claims reject_rate",
        [("PH1", "70", 2, 4, 0.5), ("PH1", "75", 1, 4, 0.25), (None, "70", 1, 1, 1.0)],
    ),
    "refill_gaps": Example(
        {
            "fills_raw": make_claims(
                "fill_date days_supply ndc reject_code",
                ("2025-01-01T23:00:00", "30"),
                ("2025-01-01T01:00:00", "-30"),
                ("2025-01-15", "30", "statin", "70"),
                ("2025-02-01", None),
                ("2025-03-01", "30"),
                ("2025-03-02", "30", "opioid"),
            )
        },
        "fill_id fill_day previous_fill_day previous_days_supply gap_days",
        [
            ("F0", JAN, None, None, None),
            ("F1", JAN, JAN, 30, -30),
            ("F3", FEB, JAN, 30, 1),
            ("F4", MAR, FEB, None, None),
        ],
    ),
    "plan_change_history": Example(
        {
            "patient_snapshots": make_snapshots(
                ("2025-01-01", "back", "A"),
                ("2025-02-01", "back", None),
                ("2025-02-01", "back", None),
                ("2025-03-01", "back", "A"),
                ("2025-01-01", "moves", "A", "OH"),
                ("2025-03-01", "moves", "A", "PA"),
            )
        },
        "patient_id changed_at old_plan_id new_plan_id",
        [
            ("back", parse_datetime("2025-02-01"), "A", None),
            ("back", parse_datetime("2025-03-01"), None, "A"),
        ],
    ),
    "drug_mart_by_code": Example(
        LABEL_SOURCE_TABLES,
        "ndc matched label_ndc",
        [("03", False, None), ("1", True, "1"), ("2", False, None), ("4", False, None)],
    ),
    "drug_mart_by_name": Example(
        LABEL_SOURCE_TABLES,
        "ndc matched label_ndc",
        [("03", False, None), ("1", True, "8"), ("2", True, "8"), ("4", False, None)],
    ),
    "member_month_cost": Example(
        {
            "patient_snapshots": make_snapshots(
                ("2025-02-01", "leaves", "PLAN1"),
                ("2025-04-01", "leaves", "other"),
                ("2025-02-01T00:00:01", "joins late", "PLAN1"),
            ),
            "fills_raw": make_claims(
                "fill_date", *((f"2025-0{month}-15",) for month in range(1, 5))
            ),
        },
        "fill_month plan_paid members cost_per_member",
        [(JAN, 10, 0, None), (FEB, 10, 1, 10.0), (MAR, 10, 2, 5.0), (APR, 10, 1, 10.0)],
    ),
    "generic_savings": Example(
        {
            "drugs": rows(
                "ndc generic_name strength form is_generic awp_unit_price",
                ("brand", " X ", "5", "tab", False, Decimal(40)),
                ("as cheap", "x", "5", "tab", False, Decimal(10)),
                ("g2", "x", "5", "tab", True, Decimal(10)),
                ("g1", "x", "5", "tab", True, Decimal(10)),
                ("free", "x", "5", "tab", True, Decimal(0)),
                ("weaker", "x", "2", "tab", True, Decimal(1)),
            ),
            "fills_raw": make_claims(
                "ndc ingredient_cost reject_code",
                ("brand", "60"),
                ("brand", "40"),
                ("brand", None),
                ("brand", "99", "70"),
                ("as cheap", "99"),
            ),
        },
        "brand_ndc generic_ndc brand_fills brand_cost estimated_savings",
        [("brand", "g1", 2, 100, 75.0)],
    ),
    "early_controlled_refills": Example(
        {
            "drugs": rows(
                "ndc generic_name is_controlled_substance",
                ("a", "Calm ", True),
                ("b", "calm", True),
            ),
            "fills_raw": make_claims(
                "ndc fill_date days_supply prescriber_id pharmacy_id",
                ("a", "2025-01-01", "8"),
                ("b", "2025-01-07", "8"),
                ("a", "2025-01-12", "0", "DR2", None),
                ("a", "2025-01-12", "8"),
            ),
        },
        "fill_id substance previous_fill_id days_since_previous other_prescriber other_pharmacy",
        [("F2", "calm", "F1", 5, True, False)],
    ),
    "prescriber_opioid_peers": Example(
        {
            "prescribers": rows(
                "prescriber_id specialty", *zip("ABCDE", ["Pain"] * 5), ("N",)
            ),
            "fills_raw": make_claims(
                "prescriber_id ndc",
                *zip("ABN", ["opioid"] * 3),
                *zip("BCD", ["statin"] * 3),
            ),
        },
        "prescriber_id opioid_share peer_median peer_rank",
        [
            ("A", 1.0, 0.25, 1),
            ("B", 0.5, 0.25, 2),
            ("C", 0.0, 0.25, 3),
            ("D", 0.0, 0.25, 3),
            ("N", 1.0, 1.0, 1),
        ],
    ),
    "measure_subtotals": Example(
        {
            "fills_raw": make_claims(
                "ndc plan_paid_amount", ("opioid", "10"), ("unlisted", None)
            )
        },
        "rolled_up payer drug_class year total_fills total_plan_paid opioid_fills",
        [
            (0, None, "Opioid", 2025, 1, 10, 1),
            (0, None, None, 2025, 1, None, 0),
            (1, None, "Opioid", None, 1, 10, 1),
            (1, None, None, None, 1, None, 0),
            (2, None, None, 2025, 2, 10, 1),
            (3, None, None, None, 2, 10, 1),
            (4, None, "Opioid", 2025, 1, 10, 1),
            (4, None, None, 2025, 1, None, 0),
            (5, None, "Opioid", None, 1, 10, 1),
            (5, None, None, None, 1, None, 0),
            (6, None, None, 2025, 2, 10, 1),
            (7, None, None, None, 2, 10, 1),
        ],
    ),
    "duplicate_billing": Example(
        {
            "fills_raw": make_claims(
                "fill_date plan_paid_amount pharmacy_id reject_code",
                ("2025-01-01", "10"),
                ("2025-01-01T23:59:59", "12", "PH2"),
                ("2025-01-01", "99", "PH1", "70"),
                ("2025-01-02", "99"),
            )
        },
        "fill_day paid_claims first_fill_id last_fill_id several_pharmacies excess_paid",
        [(JAN, 2, "F0", "F1", True, 10)],
    ),
    "coverage_mismatches": Example(
        {
            "patient_snapshots": make_snapshots(
                ("2025-01-01", "P1", "PLAN1"), ("2025-03-01", "P1", "other")
            ),
            "fills_raw": make_claims(
                "fill_date patient_id",
                ("2025-02-28T23:59:59", "P1"),
                ("2025-03-01", "P1"),
                ("2025-03-01", "P2"),
            ),
        },
        "year paid_claims unknown_coverage on_other_plan paid_for_other_plans",
        [(2025, 3, 1, 1, 10)],
    ),
    "spend_change_causes": Example(
        {
            "drugs": rows("ndc drug_class", ("old", "C"), ("new", "C")),
            "fills_raw": make_claims(
                "ndc fill_date plan_paid_amount",
                ("old", "2024-12-31", "10"),
                ("old", "2025-01-01", "13"),
                ("new", "2025-01-01", "50"),
            ),
        },
        "year plan_paid spend_change volume_effect price_effect mix_effect",
        [(2025, 63, 53, 10, 3, 40)],
    ),
    "raw_fault_profile": Example(
        {
            "fills_raw": [
                claim("F0", fill_date="2025-02-30", days_supply="-1", prescriber_id=""),
                claim("F0", days_supply="0", prescriber_id="dr1", dispensing_fee="$1"),
                claim("F1", copay_amount="1", total_paid_amount="11.01"),
                claim("F2", copay_amount="1", total_paid_amount="11.004"),
            ]
        },
        """raw_rows distinct_fills bad_dates negative_supply null_prescriber orphan_prescriber
           bad_money unbalanced""",
        [(4, 3, 1, 1, 1, 1, 1, 1)],
    ),
    "resubmitted_claims": Example(
        {
            "fills_raw": make_claims(
                "fill_id drop_name plan_paid_amount _ingested_at",
                ("twice", "a", "n/a"),
                ("twice", "a", "7", LATER_TIMESTAMP),
                ("twice", "b", "7", LATER_TIMESTAMP),
                ("once", "a"),
            )
        },
        "fill_id raw_rows versions drops kept_plan_paid removed_plan_paid",
        [("twice", 3, 2, 2, 7, 7)],
    ),
    "claim_corrections": Example(
        {
            "fills_raw": [
                claim("fixed"),
                claim(
                    "fixed",
                    days_supply="7",
                    plan_paid_amount="4",
                    _ingested_at=LATER_TIMESTAMP,
                ),
                claim("resent"),
                claim("resent", _ingested_at=LATER_TIMESTAMP),
            ]
        },
        "fill_id corrected_at changed_fields paid_change",
        [
            (
                "fixed",
                parse_datetime(LATER_TIMESTAMP),
                "days_supply, plan_paid_amount",
                -6,
            )
        ],
    ),
    "star_key_audit": Example(
        {
            "drugs": DRUG_ROWS * 3,
            "fills_raw": make_claims(
                "prescriber_id", ("DR1",), ("dr1",), ("dr1",), ("",)
            ),
        },
        "key_column null_fills orphan_fills orphan_keys matched_fills fanout_rows",
        [
            ("ndc", 0, 0, 0, 4, 8),
            ("patient_id", 0, 4, 1, 0, 0),
            ("pharmacy_id", 0, 4, 1, 0, 0),
            ("plan_id", 0, 4, 1, 0, 0),
            ("prescriber_id", 1, 2, 1, 1, 0),
        ],
    ),
    "missed_drop_audit": Example(
        {
            "fill_drops": rows(
                "drop_name modified_at arrived_at",
                ("a", utc("2025-02-01"), utc("2025-02-02")),
                ("beside a", utc("2025-01-01"), utc("2025-02-02")),
                ("tied", utc("2025-02-01"), utc("2025-02-03")),
            ),
            "fills_raw": make_claims(
                "fill_id drop_name",
                ("x", "a"),
                ("x", "tied"),
                ("y", "tied"),
                ("y", "tied"),
            ),
        },
        "drop_name missed raw_rows distinct_fills lost_fills",
        [("a", False, 1, 1, 0), ("beside a", False, 0, 0, 0), ("tied", True, 3, 2, 1)],
    ),
    "run_log_health": Example(
        {
            "run_log": [
                {
                    "run_id": run_id,
                    "status": status,
                    "rows_processed": 5,
                    "run_timestamp": utc(LATER_TIMESTAMP),
                }
                for run_id, status in zip(
                    "1123456",
                    [
                        "failed",
                        "failed",
                        "failed",
                        None,
                        "failed",
                        "success",
                        "success",
                    ],
                )
            ]
        },
        "runs failed_runs rows_processed last_success longest_failure_streak",
        [(6, 3, 10, parse_datetime(LATER_TIMESTAMP), 2)],
    ),
    "event_claim_reconciliation": Example(
        {
            "fills_raw": make_claims(
                "reject_code prescriber_id", ("70",), ("70",), (None, "DR9"), ()
            ),
            "pos_messages": [
                make_message(1, fill_id="F0"),
                make_message(2, fill_id="F0", status="REJECTED"),
                make_message(3, fill_id="F1"),
                make_message(4, fill_id="F1", status="REJECTED", event_id="E3"),
                make_message(5, fill_id="F2"),
                make_message(6, fill_id="F9"),
            ],
        },
        "fill_id event_status claim_status outcome",
        [
            ("F0", "REJECTED", "REJECTED", "match"),
            ("F1", "APPROVED", "REJECTED", "mismatch"),
            ("F2", "APPROVED", "APPROVED", "quarantined"),
            ("F9", "APPROVED", None, "no_claim"),
        ],
    ),
    "event_schema_drift": Example(
        {
            "pos_messages": rows(
                "message_id enqueued_at body",
                (1, utc("2025-01-01"), '{"status": null, "Status": {"inner": 1}}'),
                (2, utc("2025-01-02"), '{"status": "APPROVED"}'),
                (3, utc("2025-01-03"), '{"status": "cut'),
            )
        },
        "field_name messages message_share last_seen declared",
        [
            ("Status", 1, 0.5, parse_datetime("2025-01-01"), False),
            ("status", 2, 1.0, parse_datetime("2025-01-02"), True),
        ],
    ),
    "fill_date_spellings": Example(
        {
            "fills_raw": make_claims(
                "fill_date", ("2025-03-07",), ("2025-02-30",), ("07-Mar-2025",)
            )
        },
        "shape raw_rows unreadable unreadable_example",
        [("99-aaa-9999", 1, 0, None), ("9999-99-99", 2, 1, "2025-02-30")],
    ),
    "drug_list_conflicts": Example(
        {
            "drugs": [*DRUG_ROWS * 2, DRUG_ROWS[0] | {"is_generic": None}],
            "fills_raw": [claim("F")],
        },
        "ndc versions disputed_columns fills",
        [("statin", 2, "is_generic", 1)],
    ),
    "masking_exposure": Example(
        {
            "patient_snapshots": make_snapshots(
                *(
                    (LATER_TIMESTAMP, name, "A", "OH", name)
                    for name in "Al Ann Abe Ada Amy Bo Bea Cy".split()
                )
            )
        },
        "patients unique_patients exposed_patients",
        [(8, 1, 3)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    def make_isolated_query(name):
        tables = {"drugs": DRUG_ROWS, "prescribers": PRESCRIBER_ROWS} | EXAMPLES[
            name
        ].tables
        source_dir = write_sources(tmp_path_factory.mktemp(name), **tables)
        return lambda session, _: QUERIES[name](session, source_dir)

    return run_queries(
        spark, {name: make_isolated_query(name) for name in EXAMPLES}, ""
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    example = EXAMPLES[name]
    assert (
        collect_sorted_tuples(outcomes[name].result().select(example.columns.split()))
        == example.expected
    )
