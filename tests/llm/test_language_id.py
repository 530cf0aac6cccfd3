import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from claimsflow.llm import queries
from claimsflow.llm.language_id import identify_language, train_language_model
from claimsflow.session import create_small_df
from tests.llm import corpora
from tests.llm.corpora import (
    row_multiset,
    collect_dicts,
    make_documents_df,
    collect_and_check_passthrough,
    random_text,
    with_conflicting_columns,
)

# Synthetic languages with mostly overlapping alphabets.
LETTERS = {"aa": "aaabcdé", "bb": "abbbcdü"}
TRAINING_SAMPLES = [
    (random_text(n, 150, letters=LETTERS[lang]), lang)
    for lang in LETTERS
    for n in range(8)
]


def make_training_df(spark, rows):
    records = [{"text": text, "lang": lang} for text, lang in rows]
    return create_small_df(spark, records, "text string, lang string")


def reference_code_length(training_texts, text, order):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""

    def iter_contexts(text):
        padded = b"\xff" * order + text.encode()
        for pos in range(order, len(padded)):
            yield [padded[pos - depth : pos] for depth in range(order, -1, -1)], padded[
                pos
            ]

    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        for contexts, byte in iter_contexts(training_text):
            for context in contexts:
                context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_samples = [(None, "cc"), ("", "dd"), ("no language", None)]
    return train_language_model(
        with_conflicting_columns(
            make_training_df(spark, TRAINING_SAMPLES + invalid_samples), "gram", "seen"
        )
    )


def test_code_lengths_match_reference(spark, model):
    texts = [
        random_text(50, 40, letters=LETTERS["aa"]),
        TRAINING_SAMPLES[0][0],
        "a",
        "",
        "zzz 日本 abab",
    ]
    samples_by_lang = {
        lang: [text for text, label in TRAINING_SAMPLES if label == lang]
        for lang in LETTERS
    }
    for row in collect_dicts(
        identify_language(make_documents_df(spark, enumerate(texts)), model)
    ):
        assert dict(row["code_bits"]) == pytest.approx(
            {
                lang: reference_code_length(samples_by_lang[lang], row["text"], order=4)
                for lang in LETTERS
            }
        )


def test_pruned_model_respects_max_entries_and_stays_normalized(spark):
    pruned_model = train_language_model(
        make_training_df(spark, TRAINING_SAMPLES), max_entries=300
    )
    assert 100 < sum(len(tree.grams) for tree in pruned_model.trees.values()) <= 300
    for prefix in (b"", b"ab", b"dcb a", b"zzzz"):
        lengths = pruned_model.code_lengths(
            [prefix, *(prefix + bytes([byte]) for byte in range(256))]
        )
        assert (2 ** (lengths[0] - lengths[1:])).sum(axis=0) == pytest.approx(1)


@pytest.mark.parametrize("max_entries", [0, 300])
def test_code_lengths_match_reference_when_model_exceeds_max_entries(
    spark, max_entries
):
    rows = [*TRAINING_SAMPLES, ("xyz zyx", "rare")]
    bounded_model = train_language_model(
        make_training_df(spark, rows), max_entries=max_entries
    )
    texts = [
        random_text(50, 40, letters=LETTERS["aa"]),
        TRAINING_SAMPLES[0][0],
        "xyz",
        "xyz",
        "",
        None,
        "日本 ab",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "group", "key"
    )
    results = collect_and_check_passthrough(identify_language(docs_df, bounded_model))
    assert row_multiset(results, "doc_id", "text") == Counter(enumerate(texts))
    samples_by_lang = {
        lang: [text for text, label in rows if label == lang] for _, lang in rows
    }
    for row in results:
        assert dict(row["code_bits"]) == pytest.approx(
            {
                lang: reference_code_length(samples, row["text"] or "", 4)
                for lang, samples in samples_by_lang.items()
            }
        )
    assert ("xyz", "rare") in row_multiset(results, "text", "lang_pred")
    assert (
        collect_dicts(identify_language(make_documents_df(spark, []), bounded_model))
        == []
    )


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    mostly_bb_text = f"{random_text(60, 50, letters=LETTERS['aa'])} {random_text(61, 500, letters=LETTERS['bb'])}"
    rows = [*corpora.edge_case_rows(), (30, "12 + 30 = 42"), (31, mostly_bb_text)]
    results = collect_and_check_passthrough(
        identify_language(
            with_conflicting_columns(make_documents_df(spark, rows), "score"), model
        )
    )
    assert len(results) == len(rows)
    for row in results:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in LETTERS and 0.5 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert (31, "bb") in row_multiset(results, "doc_id", "lang_pred")


def test_breaks_ties_by_language_sort_order(spark):
    tied_model = train_language_model(
        make_training_df(spark, [("same", "y"), ("same", "x")]), order=0
    )
    results = collect_dicts(
        identify_language(make_documents_df(spark, [(1, "same")]), tied_model)
    )
    assert row_multiset(results, "lang_pred", "score") == {("x", 0.5): 1}


def test_handles_empty_inputs(spark, model):
    assert collect_dicts(identify_language(make_documents_df(spark, []), model)) == []
    empty_model = train_language_model(make_training_df(spark, []))
    results = collect_dicts(
        identify_language(
            make_documents_df(spark, [(1, "text"), (2, None)]), empty_model
        )
    )
    assert row_multiset(results, "lang_pred", "score") == {("und", 0): 2}


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    languages = dict(zip(documents["doc_id"], documents["lang"]))
    results = collect_dicts(queries.language_id(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == languages[row["doc_id"]]
        for row in results
        if row["held_out"]
    ]
    assert (
        len(results) == len(languages)
        and len(results) / 4 < len(is_correct) < len(results) / 2
    )
    assert sum(is_correct) >= 0.97 * len(is_correct)
