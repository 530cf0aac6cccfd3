import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from claimsflow.llm import queries
from claimsflow.llm.hashing import rolling_hashes
from claimsflow.llm.substring_dedup import remove_repeated_windows
from tests.llm import corpora
from tests.llm.corpora import (
    row_multiset,
    collect_dicts,
    make_documents_df,
    collect_and_check_passthrough,
    rank,
    find_true_spans,
    with_conflicting_columns,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, window, min_copies=2):
    """Yield the document ID, word count, removed spans and remaining text for each row."""
    first_rank, ngram_counts = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            first_rank.setdefault(ngram, rank(doc_id))
            ngram_counts[ngram] += 1
    for doc_id, text in rows:
        words = split_words(text)
        removed_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if first_rank[ngram] < rank(doc_id) and ngram_counts[ngram] >= min_copies:
                removed_mask[start : start + window] = [True] * window
        yield doc_id, len(words), find_true_spans(removed_mask), " ".join(
            word for word, removed in zip(words, removed_mask) if not removed
        )


def summarize_results(rows):
    rows = [
        row | {"kept_text": " ".join(split_words(row["kept_text"]))} for row in rows
    ]
    return row_multiset(rows, "doc_id", "n_words", "removed", "kept_text")


def test_rolling_hash_is_position_independent():
    values = np.random.default_rng(0).integers(0, 2**64, 40, dtype=np.uint64)
    window_hashes = [
        rolling_hashes(values[start : start + 7], 7)[0] for start in range(34)
    ]
    assert rolling_hashes(values, 7).tolist() == window_hashes
    assert len(set(window_hashes)) == 34


def test_removes_passage_from_later_document_and_preserves_whitespace(spark):
    docs_df = make_documents_df(spark, [(2, "x\ty a b  c d\nz\n"), (1, "a b c d")])
    actual = row_multiset(
        collect_dicts(remove_repeated_windows(docs_df, 3)),
        "doc_id",
        "removed",
        "kept_text",
    )
    assert actual == Counter([(1, (), "a b c d"), (2, ((2, 6),), "x\ty z\n")])


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = corpora.edge_case_rows()
    result_df = remove_repeated_windows(
        with_conflicting_columns(make_documents_df(spark, rows), "removed", "N_WORDS")
    )
    assert summarize_results(collect_and_check_passthrough(result_df)) == Counter(
        brute_force(rows, 50)
    )


@pytest.mark.parametrize("window, min_copies, partitions", [(5, 2, 1), (6, 4, 3)])
def test_highly_repetitive_text_matches_brute_force(
    spark, window, min_copies, partitions
):
    rng = random.Random(window)
    rows = [
        (n // 2, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(90)
    ]
    result_df = remove_repeated_windows(
        make_documents_df(spark, rows, partitions), window, min_copies
    )
    assert summarize_results(collect_dicts(result_df)) == Counter(
        brute_force(rows, window, min_copies)
    )


def test_handles_empty_input(spark):
    assert collect_dicts(remove_repeated_windows(make_documents_df(spark, []))) == []


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    result_df = queries.substring_dedup(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert row_multiset(
        collect_dicts(result_df), "doc_id", "n_words", "n_removed", "kept_sha256"
    ) == Counter(
        (
            doc_id,
            num_words,
            sum(end - start for start, end in removed_spans),
            sha256(kept_text.encode()).hexdigest(),
        )
        for doc_id, num_words, removed_spans, kept_text in brute_force(sample_texts, 50)
    )
