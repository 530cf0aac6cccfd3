"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimsflow.llm import queries
from claimsflow.llm.secret_scan import find_secrets
from tests.llm import corpora
from tests.llm.corpora import (
    collect_dicts,
    make_documents_df,
    collect_and_check_passthrough,
    with_conflicting_columns,
)

# Maps each text to the secret literals that are detectable only from their assignment.
LITERALS = {
    'db_pwd = "c0rrect horse!"': ["c0rrect horse!"],
    "clientSecret: str = 'q9!Lm#2z'": ["q9!Lm#2z"],
    '{"private_key": "zz$91-Ab", "title": "zz$91-Ac"}': ["zz$91-Ab"],
    'env["AUTH_PASS"] := `x7!kkQ20`': ["x7!kkQ20"],
    "<passphrase>open!Sesame9</passphrase>": ["open!Sesame9"],
    '<add key="Db.Password" value="Vv5!vv5!"/>': ["Vv5!vv5!"],
    "run --api-key k9!Zk9!Z --verbose": ["k9!Zk9!Z"],
    "ENV SIGNING_KEY Zx81!aaQ": ["Zx81!aaQ"],
    "define('DB_PASSWORD', 'p!9Xp!9X');": ["p!9Xp!9X"],
    'link = "Server=db;Uid=me;Pwd=Xy!12345"': ["Xy!12345"],
    'a = "Qw3"\nb = a + "!rT9z"\nc = b\nself.password = c': ["Qw3", "!rT9z"],
    'HALF=Ab1!\nexport CREDENTIALS="${HALF}zz9"': ["Ab1!", "zz9"],
    'pwd = "Ab1"\npwd += "!Cd2"': ["Ab1", "!Cd2"],
    'a = "Old!1234"\na = "New!1234"\npwd = a': ["New!1234"],
    'ssh_key = """line one\nLine 2"""': ["line one\nLine 2"],
    'greeting = "Xy!12345"': [],
    'pwd_file = "/etc/App/pwd1.txt"': [],
    'pwd = read_it("Prompt1!")': [],
    "pwd = settings.database.pwd": [],
    'pwd = "<your password here>"\npsk = "${FROM_OUTSIDE}"': [],
    'if pwd == "Xy!12345": pass': [],
    'token = "Xy12345678"': [],
}


def reference_matches(text, whole=False):
    """Return kind:start:end for each value (or full match if ``whole``) using a naive regex scan."""
    assign_pattern = (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    assign_pattern += r"([A-Za-z0-9+/_.=-]+)"
    matches = [
        (*match.span(0 if whole else group), pattern_index, kind)
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            [
                ("assign", re.compile(assign_pattern, re.IGNORECASE | re.ASCII), 2, 6),
                ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
                ("hex", re.compile("[0-9a-f]+"), 0, 24),
            ]
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [
        f"{kind}:{start}:{end}"
        for start, end, _, kind in sorted(matches, key=lambda m: m[::2])
    ]


def get_pattern_matches(row):
    return [
        "{kind}:{start}:{end}".format(**s)
        for s in row["secrets"]
        if s["kind"] != "literal"
    ]


@pytest.fixture(scope="module")
def scanned(spark):
    results = collect_dicts(find_secrets(make_documents_df(spark, enumerate(LITERALS))))
    return {row["text"]: row["secrets"] for row in results}


@pytest.mark.parametrize("text", LITERALS)
def test_classifies_literals_by_assignment_target(scanned, text):
    literals = [
        text[s["start"] : s["end"]] for s in scanned[text] if s["kind"] == "literal"
    ]
    assert literals == LITERALS[text]


def test_propagated_literal_reports_sensitive_target_name(scanned):
    secrets = scanned['a = "Qw3"\nb = a + "!rT9z"\nc = b\nself.password = c']
    assert {secret["name"] for secret in secrets} == {"self.password"}


def test_patterns_match_reference_on_random_fragments(spark):
    fragments = "Token PASSWD api_key apikey ſecret = : ' \" AKIA ABCDEFGH1 01234567ab é 𝄞 + ( < --"
    fragments, rng = [*fragments.split(), " ", "\n"], random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(50)))) for n in range(1500)
    ]
    results = collect_dicts(find_secrets(make_documents_df(spark, rows)))
    assert all(
        get_pattern_matches(row) == reference_matches(row["text"]) for row in results
    )
    assert {s["kind"] for row in results for s in row["secrets"]} >= {
        "assign",
        "access",
        "hex",
    }


def test_handles_edge_cases_and_conflicting_columns(spark):
    exponential_concat = 's = "Ab1!"\n' + "s = s + s\n" * 500 + "pwd = s"
    adversarial_texts = [
        "a=" * 20_000,
        "a-" * 100_000 + "=",
        exponential_concat,
        "a=+" * 30_000,
    ]
    rows = [
        *corpora.edge_case_rows(),
        *enumerate(adversarial_texts, 30),
        (40, "x " * 200_000 + "secret=abcdef"),
    ]
    results = collect_and_check_passthrough(
        find_secrets(
            with_conflicting_columns(make_documents_df(spark, rows), "secrets")
        )
    )
    assert len(results) == len(rows)
    assert {
        r["doc_id"]: r["secrets"][0]["start"] for r in results if r["secrets"] != []
    } == {
        32: 5,
        40: 400_007,
    }


def test_handles_empty_input(spark):
    assert collect_dicts(find_secrets(make_documents_df(spark, []))) == []


def test_query_reports_all_pattern_matches(spark, sample_dir, sample_texts):
    texts = dict(sample_texts)
    results = collect_dicts(queries.secret_scan(spark, sample_dir))
    assert len(results) == len(texts) and any(row["spans"] for row in results)
    for row in results:
        expected = reference_matches(texts[row["doc_id"]], whole=True)
        assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_query_reports_full_match_spans_as_code_point_offsets(spark, tmp_path):
    texts = [f"𝄞 Token = '{'ab' * 12}' apikey:AKIA{'Z' * 16} secret=short", None]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    spans = "assign:2:35,hex:11:35,assign:37:64,access:44:64"
    assert sorted(map(tuple, queries.secret_scan(spark, str(tmp_path)).collect())) == [
        (1, 2, 1, 1, sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]
