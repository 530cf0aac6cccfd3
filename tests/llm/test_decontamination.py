import random
import re
from collections import Counter
from operator import eq

import numpy as np
import pyarrow.parquet as pq

from claimsflow.llm import decontamination, queries
from claimsflow.llm.decontamination import find_benchmark_overlap
from claimsflow.llm.tiling import greedy_string_tiling
from tests.llm import corpora
from tests.llm.corpora import (
    row_multiset,
    collect_dicts,
    make_documents_df,
    collect_and_check_passthrough,
    random_text,
    with_conflicting_columns,
)


def reference_greedy_tiling(pattern, text, min_match):
    """Compute greedy string tiling by trying every pair of start positions for each tile."""
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best = (0, 0, 0)
        for pattern_start in range(len(pattern)):
            for text_start in range(len(text)):
                length = [
                    *map(eq, pattern[pattern_start:], text[text_start:]),
                    False,
                ].index(False)
                best = max(best, (length, -pattern_start, -text_start))
        length = best[0]
        pattern_start = -best[1]
        text_start = -best[2]
        if length < min_match:
            return sorted(tiles)
        tiles.append((pattern_start, text_start, length))
        pattern[pattern_start : pattern_start + length] = [object()] * length
        text[text_start : text_start + length] = [object()] * length


def items(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_running_karp_rabin_matches_reference_tiling():
    rng = np.random.default_rng(0)
    for case in range(300):
        sizes, alphabet_size, min_match = (
            rng.integers(0, 36, 2),
            1 + case % 3,
            1 + case % 4,
        )
        pattern, text = (
            rng.integers(1, 1 + alphabet_size, size).astype(np.uint64) for size in sizes
        )
        expected = reference_greedy_tiling(pattern.tolist(), text.tolist(), min_match)
        assert greedy_string_tiling(pattern, text, min_match) == expected


def test_detects_reordered_and_reformatted_passages(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    rows = [
        (1, "Nine, TEN; eleven — twelve! So: one two\nthree four five."),
        (2, "x one two three four five six"),
        (3, "one two three four five. one two three four five."),
        (4, "one two three x four five six x seven eight nine x ten eleven twelve"),
    ]
    results = collect_dicts(
        find_benchmark_overlap(
            make_documents_df(spark, rows), items(spark, [(9, item)])
        )
    )
    assert row_multiset(
        results, "doc_id", "contaminated", "item_id", "coverage", "tiles"
    ) == Counter(
        [
            (1, True, 9, 0.75, ((0, 5, 5), (8, 0, 4))),
            (2, True, 9, 0.5, ((0, 1, 6),)),
            (3, False, None, None, None),
            (4, False, None, None, None),
        ]
    )


def test_seeding_finds_all_matches_with_common_phrases_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_SLOT_BITS", 3)
    rng = random.Random(0)

    def generate_text():
        common_prefix = ["which of the following"] * (rng.random() < 0.7)
        return " ".join(common_prefix + rng.choices("abcde", k=rng.randrange(22)))

    rows = [(n, generate_text()) for n in range(60)]
    benchmark = dict.fromkeys(generate_text() for _ in range(30))
    expected = Counter()
    for doc_id, document in rows:
        coverages = [
            sum(tile[2] for tile in reference_greedy_tiling(item, document.split(), 3))
            / len(item)
            for item in map(str.split, filter(None, benchmark))
        ]
        coverages = [coverage for coverage in coverages if coverage >= 0.6]
        expected[doc_id, len(coverages), max(coverages, default=None)] += 1
    result_df = find_benchmark_overlap(
        make_documents_df(spark, rows), items(spark, enumerate(benchmark)), 3, 0.6
    )
    assert (
        row_multiset(collect_dicts(result_df), "doc_id", "n_items", "coverage")
        == expected
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    suffix = random_text(2, 60_000)[-300:]
    benchmark = [
        (5, suffix),
        (4, suffix.upper()),
        (None, random_text(7, 80)),
        (1, None),
        (2, "word"),
    ]
    result_df = find_benchmark_overlap(
        with_conflicting_columns(
            make_documents_df(spark, corpora.edge_case_rows()),
            "item_id",
            "contaminated",
        ),
        with_conflicting_columns(items(spark, benchmark), "words", "seeds"),
    )
    rows = collect_and_check_passthrough(result_df)
    assert len(rows) == len(corpora.edge_case_rows())
    assert row_multiset(
        (row for row in rows if row["contaminated"]), "doc_id", "n_items", "item_id"
    ) == {
        (12, 1, 4): 1,
        (13, 1, 4): 1,
        (14, 1, None): 2,
        (15, 1, None): 1,
    }


def test_handles_empty_inputs(spark):
    rows = [(1, random_text(1, 20))]
    assert (
        collect_dicts(
            find_benchmark_overlap(make_documents_df(spark, []), items(spark, rows))
        )
        == []
    )
    results = collect_dicts(
        find_benchmark_overlap(make_documents_df(spark, rows), items(spark, []))
    )
    assert row_multiset(results, "doc_id", "contaminated", "n_items") == {
        (1, False, 0): 1
    }


def test_query_flags_documents_quoting_benchmark_items(spark, sample_dir, sample_texts):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    item_texts = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    item_texts, doc_texts = list(map(normalize, item_texts)), {
        doc_id: normalize(text) for doc_id, text in sample_texts
    }
    expected = {
        doc_id: any(item in text for item in item_texts)
        for doc_id, text in doc_texts.items()
    }
    results = collect_dicts(queries.decontamination(spark, sample_dir))
    assert any(expected.values())
    assert {row["doc_id"]: row["coverage"] == 1 for row in results} == expected
    assert sum(row["contaminated"] for row in results) <= 1.1 * sum(expected.values())
