import os
import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest

from claimsflow.llm import queries, suffix_dedup
from claimsflow.llm.deep_shallow import sort_suffixes
from claimsflow.llm.suffix_dedup import remove_repeated_bytes
from claimsflow.session import setting
from tests.llm import corpora
from tests.llm.corpora import (
    row_multiset,
    collect_dicts,
    make_documents_df,
    collect_and_check_passthrough,
    random_text,
    rank,
    find_true_spans,
    with_conflicting_columns,
)


def brute_force(rows, min_length):
    """Return the expected (doc_id, removed spans, kept bytes) for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - min_length + 1):
            if data[offset : offset + min_length] in seen:
                removed_mask[offset : offset + min_length] = True
            seen.add(data[offset : offset + min_length])
        results[doc_id, text] = (
            doc_id,
            find_true_spans(removed_mask),
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return [results[row] for row in rows]


def assert_exact(spark, rows, min_length, partitions=2):
    actual = collect_dicts(
        remove_repeated_bytes(make_documents_df(spark, rows, partitions), min_length)
    )
    assert row_multiset(actual, "doc_id", "removed", "kept") == Counter(
        brute_force(rows, min_length)
    )


@pytest.mark.parametrize("seed", range(12))
def test_deep_shallow_sort_matches_builtin_sort(seed):
    rng = np.random.default_rng(seed)
    text = rng.choice(np.array([0, 1, 255], np.uint8), 600, p=[0.94, 0.03, 0.03])
    starts = rng.integers(0, 601, 900)
    lengths = np.minimum(rng.integers(0, 120, 900), 600 - starts)
    suffixes = [
        text[start : start + length].tobytes() for start, length in zip(starts, lengths)
    ]

    order, lcp_lengths = sort_suffixes(
        text, starts, lengths, shallow_depth=7 * (1 + seed % 6)
    )
    assert sorted(order) == list(range(900))
    assert [suffixes[index] for index in order] == sorted(suffixes)
    prefixes = map(os.path.commonprefix, pairwise(sorted(suffixes)))
    assert list(lcp_lengths[1:]) == list(map(len, prefixes))


def test_matches_can_overlap_but_not_cross_document_boundaries(spark):
    rows = [(1, "aaaaaaa"), (2, "xyz"), (3, "123"), (4, "-yz12-aaaa-")]
    actual = collect_dicts(
        remove_repeated_bytes(make_documents_df(spark, rows), min_length=4)
    )
    assert row_multiset(actual, "doc_id", "kept") == Counter(
        [(1, b"a"), (2, b"xyz"), (3, b"123"), (4, b"-yz12--")]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = corpora.edge_case_rows()
    actual = collect_and_check_passthrough(
        remove_repeated_bytes(
            with_conflicting_columns(make_documents_df(spark, rows), "kept")
        )
    )
    assert row_multiset(actual, "doc_id", "removed", "kept") == Counter(
        brute_force(rows, 100)
    )


@pytest.mark.parametrize("length", [1, 13])
def test_dense_repeats(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(200)))) for n in range(80)]
    assert_exact(spark, rows, length)


def test_splitting_skewed_phrase_finds_all_duplicates(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_CROWD_BOUNDS", (5, 5))
    monkeypatch.setattr(suffix_dedup, "_PIECES_PER_SORT", 40)
    monkeypatch.setattr(suffix_dedup, "_PIECES_PER_CUT", 25)
    monkeypatch.setattr(suffix_dedup, "_CHUNK_BYTES", 2000)
    rng = random.Random(0)

    def make_noise():
        return "".join(rng.choices("xy", k=40))

    rows = [
        (
            n,
            f"{make_noise()}{random_text(1, 15)}{make_noise()}{random_text(2, 30) * (n % 2)}",
        )
        for n in range(200)
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "30"):
        assert_exact(spark, rows, 100, partitions=5)


def test_documents_with_same_id_keep_one_copy_of_shared_passage(spark):
    docs = make_documents_df(
        spark, [(1, f"<{random_text(1, 40)}"), (1, f"{random_text(1, 40)}>")]
    )
    assert sorted(
        len(row["removed"]) for row in collect_dicts(remove_repeated_bytes(docs))
    ) == [0, 1]


def test_handles_empty_input(spark):
    assert_exact(spark, [], 100)


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    result_df = queries.suffix_array_dedup(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + ["string"]
    expected = Counter()
    for doc_id, spans, kept_bytes in brute_force(sample_texts, 100):
        n_removed = sum(end - start for start, end in spans)
        expected[
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        ] += 1
    columns = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert row_multiset(collect_dicts(result_df), *columns) == expected
