"""Small edge-case source tables with far more dirty values and ties than real data.

All of the data, including the names and malformed text, is synthetic.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from claimsflow.schemas import MONEY_COLUMNS
from tests.builders import utc

EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    " x ",
    'say "hi", ok',
    "a\nb",
    "a\r\nb",
    "\\",
    "#1",
    "null",
    "𝛃é",
    "ｚ",
]
EDGE_CASE_DATES = [
    *(
        "2025-02-30",
        "02/29/2025",
        "31-Apr-2025",
        "2025-03-07T24:00:00",
        "2025-03-07T10:00:60",
    ),
    *(
        " 2025-03-07",
        "2025-03-07\n",
        "2025-3-7",
        "2025-03-07 10:00:00",
        "07-March-2025",
        "",
        None,
    ),
]
EDGE_CASE_INTEGERS = [
    "+5",
    "-7",
    " 12 ",
    "0",
    "007",
    "3.0",
    "1e2",
    "\t3",
    "2147483648",
    "٣",
    "",
    None,
]
EDGE_CASE_MONEY = [
    *(".5", "5.", "+1.005", "-0.005", " 2.499 ", "99999999.994", "99999999.995"),
    *("1e3", "NaN", "$4", "1,000", "-", ".", "", None),
]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        " \t",
        "null",
        "7",
        "[]",
        '[{"event_id": "E1"}]',
        "{}",
        "{'event_id': 'E1'}",
    ),
    *(
        '{"event_id": "E1"',
        '{"event_id": "E1"} x',
        '{"event_id": "E1"}{}',
        '{"event_id": "E1"},{}',
    ),
    *(
        '\n{"event_id": 12, "Status": "x"} ',
        '{"event_id": "E2", "status": {"code": 1}, "": null}',
    ),
]

DROPS = [
    ("first", "2024-08-01", "2024-08-01"),
    ("with space+plus%", "2024-09-01", "2024-09-15"),
    ("late", "2024-08-20", "2024-10-01"),
    ("twin/a", "2025-02-01", "2025-02-02"),
    ("_twin[b].csv", "2025-02-01", "2025-02-02"),
    ("on the mark", "2025-02-01", "2025-06-01"),
    ("lást", "2025-12-01", "2025-12-01"),
    ("empty", "2026-01-05", "2026-01-05"),
]
SNAPSHOTS = [
    "2024-11-01",
    "2024-12-15T08:00:00",
    "2025-01-01",
    "2025-02-01",
    "2025-03-10",
]
DRUG_CLASSES = [
    "Statin",
    "Antidiabetic",
    "Antidiabetic/Basal",
    "Opioid",
    "Benzodiazepine",
    None,
]
GENERIC_NAMES = [
    "alfa",
    " ALFA ",
    "alpha",
    "bétamine",
    "betamin",
    "a",
    "gammazole",
    "",
    " ",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _DataGenerator(seed)
    return {
        "fills_raw": _generate_claims(rng),
        "fill_drops": [
            {
                "drop_name": name,
                "modified_at": utc(modified_at),
                "arrived_at": utc(arrived_at),
            }
            for name, modified_at, arrived_at in DROPS
        ],
        "patient_snapshots": rng.with_copies(_generate_snapshots(rng)),
        "prescribers": _generate_dimension(
            rng, "prescriber_id", "DR", 9, "specialty", "state", "npi"
        ),
        "pharmacies": _generate_dimension(
            rng, "pharmacy_id", "PH", 4, "channel", "state", "city"
        ),
        "health_plans": _generate_dimension(
            rng, "plan_id", "PLAN", 4, "payer", "plan_type"
        ),
        "drugs": rng.with_copies(
            [_generate_drug(rng, index % 18) for index in range(24)]
        ),
        "label_pages": rng.with_copies(_generate_label_pages(rng)),
        "pos_messages": [
            _generate_message(rng, message_id) for message_id in range(400)
        ],
        "load_watermarks": [
            {"entity_name": "fills_raw", "last_watermark_utc": utc("2024-08-20")},
            {"entity_name": "fills_raw"},
            {"entity_name": "FILLS_RAW"},
        ],
        "run_log": rng.with_copies([_generate_run_log_entry(rng) for _ in range(150)]),
    }


class _DataGenerator(Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self, prefix, count):
        return self.mostly(
            f"{prefix}{self.randrange(count)}", [None, "", f"{prefix}1 ", "unknown"]
        )

    def moment(self, days=150):
        offset = timedelta(days=self.randrange(days), hours=self.choice([0, 2, 23]))
        return utc("2024-10-20") + offset

    def iso_time(self, days):
        return self.mostly(f"{self.moment(days):%Y-%m-%dT%H:%M:%S}", EDGE_CASE_DATES)

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5 + 1)
        self.shuffle(rows)
        return rows


def _generate_claims(rng):
    rows = [_generate_claim(rng) for _ in range(900)]
    for original in rng.choices(rows, k=150):
        field = rng.choice(list(original)[1:])
        rows.append(original | {field: _generate_claim(rng)[field]})
    drop_names = [name for name, *_ in DROPS if name != "empty"] + ["unlisted"]
    return [
        row | {"drop_name": rng.choice(drop_names)} for row in rng.with_copies(rows)
    ]


def _generate_claim(rng):
    date_format = rng.choice(["%Y-%m-%d", "%m/%d/%Y", "%d-%b-%Y", "%Y-%m-%dT%H:%M:%S"])
    fill_date = rng.choice([str, str.upper])(rng.moment().strftime(date_format))
    return {
        "fill_id": f"F{rng.randrange(700)}",
        "patient_id": rng.key("P", 10),
        "prescriber_id": rng.key("DR", 9),
        "pharmacy_id": rng.key("PH", 4),
        "plan_id": rng.key("PLAN", 4),
        "ndc": rng.key("N", 18),
        "drug_name": rng.choice(EDGE_CASE_TEXT),
        "fill_date": rng.mostly(fill_date, EDGE_CASE_DATES),
        "days_supply": rng.mostly(
            rng.choice(["1", "4", "10", "30"]), EDGE_CASE_INTEGERS
        ),
        "quantity_dispensed": rng.mostly("30", [*EDGE_CASE_INTEGERS, "-2147483648"]),
        "refill_number": rng.mostly("1", EDGE_CASE_INTEGERS),
        "is_refill": rng.choice(["True", "False", " tRUE ", "yes", "1", "t", "", None]),
        "channel": rng.mostly("retail", EDGE_CASE_TEXT),
        "reject_code": rng.mostly(None, ["R1", "R2", "", " "]),
        **{
            c: rng.mostly(str(rng.randrange(300) / 20), EDGE_CASE_MONEY)
            for c in MONEY_COLUMNS
        },
        "_source_system": rng.mostly("TILL", EDGE_CASE_TEXT),
        "_ingested_at": rng.iso_time(days=6),
    }


def _generate_snapshots(rng):
    return [
        {
            "patient_id": f"P{index}",
            "first_name": rng.choice(EDGE_CASE_TEXT),
            "last_name": rng.choice(EDGE_CASE_TEXT),
            "date_of_birth": rng.choice([date(1899, 12, 31), date(1980, 2, 29), None]),
            "gender": rng.choice(["F", "M", None]),
            "state": rng.mostly("OH", ["oh", None, "PLAN1"], 0.3),
            "plan_id": rng.mostly("PLAN1", ["PLAN2", "", None], 0.4),
            "snapshot_at": utc(snapshot_at),
        }
        for index in range(2, 40)
        for snapshot_at in SNAPSHOTS
        if rng.random() < 0.8
    ]


def _generate_dimension(rng, key, prefix, count, *attributes):
    rows = [
        {
            key: f"{prefix}{index}",
            **{a: rng.mostly("retail", EDGE_CASE_TEXT, 0.4) for a in attributes},
        }
        for index in range(count)
    ]
    return rng.with_copies(rows)


def _generate_drug(rng, index):
    drug_class = DRUG_CLASSES[index % len(DRUG_CLASSES)]
    return {
        "ndc": f"N{index}",
        "drug_name": rng.choice(EDGE_CASE_TEXT),
        "generic_name": rng.mostly("alfa", GENERIC_NAMES, 0.6),
        "drug_class": drug_class,
        "strength": rng.mostly("5 mg", [None, "5 MG"]),
        "form": "tablet",
        "is_opioid": rng.mostly(drug_class == "Opioid", [True, None]),
        "is_controlled_substance": rng.choice([True, True, False, None]),
        "is_generic": rng.mostly(index % 2 == 0, [None]),
        "awp_unit_price": rng.mostly(Decimal(rng.randrange(1, 6)), [Decimal(0), None]),
    }


def _generate_label_pages(rng):
    def make_page(total, records=4):
        results = [_generate_label(rng) for _ in range(records)]
        return json.dumps({"meta": {"results": {"total": total}}, "results": results})

    pulls = [
        {
            0: make_page(250),
            100: make_page(250),
            200: make_page(250),
            300: make_page(250),
        },
        {
            0: make_page(400),
            100: make_page(400),
            200: make_page(400, records=0),
            300: "past the stop",
        },
        {0: make_page(200, records=0), 100: make_page(1)},
        {0: make_page(None), 100: make_page(900)},
        {0: make_page(201), 100: make_page(201)},
        {0: make_page(300), 100: "<html>busy</html>", 200: make_page(300, records=0)},
        {0: make_page(200), 100: make_page(200) + "]"},
        {0: make_page(200), 50: make_page(200), 100: '{"meta": []}'},
        {100: make_page(200)},
        {0: None},
        {0: make_page(100, records=30)},
    ]
    rows = [
        {
            "pull_id": pull_id,
            "pulled_at": utc("2025-01-01") + timedelta(days=pull_id % 3, seconds=skip),
            "page_skip": skip,
            "http_status": 200,
            "body": body,
        }
        for pull_id, pages in enumerate(pulls)
        for skip, body in pages.items()
    ]
    return [*rows, rows[-1] | {"pull_id": 99, "http_status": 500}]


def _generate_label(rng):
    def make_array(*values):
        return rng.mostly([rng.choice(values), "second"], [[], None], 0.2)

    fields = {
        "product_ndc": make_array(*(f"N{index}" for index in range(10, 40))),
        "brand_name": make_array(*EDGE_CASE_TEXT),
        "generic_name": make_array(*GENERIC_NAMES, "bet", "gamazol", "gammazolexyz"),
        "manufacturer_name": make_array("Acme", "acme"),
        "route": make_array("ORAL"),
    }
    return {
        "openfda": rng.mostly(fields, [{}, None]),
        "warnings": rng.choice(
            [["one", "two"], ["𝛃" * 1500, "é" * 1500], [""], [], None]
        ),
    }


def _generate_message(rng, message_id):
    event = {
        "event_id": rng.key("E", 400),
        "event_type": "adjudication",
        "fill_id": rng.key("F", 60),
        "pharmacy_id": rng.key("PH", 4),
        "status": rng.mostly(rng.choice(["APPROVED", "REJECTED"]), ["approved", None]),
        "event_timestamp": rng.iso_time(days=5),
    }
    return {
        "message_id": message_id,
        "enqueued_at": rng.moment(days=14)
        + timedelta(microseconds=rng.choice([0, 0, 1])),
        "body": rng.mostly(json.dumps(event), EDGE_CASE_BODIES),
    }


def _generate_run_log_entry(rng):
    return {
        "run_id": rng.choice("abc"),
        "job_name": rng.choice(["load", None]),
        "entity_name": rng.choice(["fills", "Fills"]),
        "status": rng.choice(["failed", "failed", "failed", "success", "Failed", None]),
        "rows_processed": rng.choice([2_000_000_000, 5, None]),
        "error_message": rng.choice(EDGE_CASE_TEXT),
        "run_timestamp": rng.moment(days=4),
    }
