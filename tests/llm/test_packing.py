import os
import zlib
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimsflow.llm import queries, tokens
from claimsflow.llm.hilbert import hilbert_keys
from claimsflow.llm.packing import assemble_sequences, pack_documents
from claimsflow.llm.tokens import Encoder, Vocabulary
from tests.llm import corpora
from tests.llm.corpora import (
    collect_dicts,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "It's  e\u0301 \u0301x ΟΔΟΣ İ 12.5\u00a0km\u2028<|endoftext|>!\x1c\x85 \u00a0 𝄞",
    "\u00a0",
    "",
    " ~ about~ ~5\x0b\x0cIt's\r\n",
    "a" * 3000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_word_vocabulary()


def reference_token_ids(vocabulary, texts):
    encodings = Tokenizer.from_str(vocabulary.definition).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [(*encoding.ids, vocabulary.end_id) for encoding in encodings]


def sort_and_check_contiguous(segments_df, sequence_length):
    """Return the segments in order, asserting that they fill the sequences without gaps."""
    rows = sorted(
        collect_dicts(segments_df), key=lambda row: (row["sequence_id"], row["offset"])
    )
    position = 0
    for row in rows:
        assert (row["sequence_id"], row["offset"]) == divmod(position, sequence_length)
        assert 0 < row["length"] <= sequence_length - row["offset"]
        position += row["length"]
    return rows


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    "file, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_reference_tokenizer(file, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 300)
    vocab = Vocabulary.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{file}.json", 1, by_word
    )
    encoder = Encoder(vocab)
    encoded = [encoder.encode(pa.array([text]))[0] for text in EDGE_CASE_TEXTS]
    encoded += encoder.encode(pa.array(["before", *EDGE_CASE_TEXTS]).slice(1))
    assert [tuple(np.frombuffer(ids, "<u2")) for ids in encoded] == reference_token_ids(
        vocab, EDGE_CASE_TEXTS * 2
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = corpora.edge_case_rows()
    segments_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows), "offset", "tokens"),
        vocabulary,
        100,
    )
    documents = []
    for segment in sort_and_check_contiguous(segments_df, 100):
        if segment["start"] == 0:
            documents.append((segment["doc_id"], segment["doc_tokens"], []))
        assert segment["start"] == len(documents[-1][2])
        documents[-1][2].extend(np.frombuffer(segment["ids"], "<u4").tolist())
    expected_ids = reference_token_ids(vocabulary, [text for _, text in rows])
    assert Counter(
        (doc_id, size, tuple(token_ids)) for doc_id, size, token_ids in documents
    ) == Counter(
        (doc_id, len(token_ids), token_ids)
        for (doc_id, _), token_ids in zip(rows, expected_ids)
    )


def test_packs_similar_documents_together_regardless_of_partitioning(spark, vocabulary):
    topics = [random_text(seed, 100) for seed in range(5)]
    rows = [(n, f"{topics[n % 5]} {random_text(100 + n, 5)}") for n in range(100)]
    segments = sort_and_check_contiguous(
        pack_documents(make_documents_df(spark, rows), vocabulary), 2048
    )
    assert all(
        prev["curve_key"] <= curr["curve_key"] for prev, curr in pairwise(segments)
    )
    assert len(list(groupby(segment["doc_id"] % 5 for segment in segments))) < 25
    assert segments == sort_and_check_contiguous(
        pack_documents(make_documents_df(spark, rows[::-1], 3), vocabulary), 2048
    )


@pytest.mark.parametrize("words, last", [(10, 8), (11, 4)])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, vocabulary, words, last
):
    segments_df = pack_documents(
        make_documents_df(spark, [(1, "a " * words)]), vocabulary, 8
    )
    sequences = sorted(
        collect_dicts(assemble_sequences(segments_df, 8)),
        key=lambda row: row["sequence_id"],
    )
    padded_ids = [*reference_token_ids(vocabulary, ["a " * words])[0], *[0] * 8]
    assert [row["input_ids"] for row in sequences] == [
        padded_ids[:8],
        padded_ids[8 : 8 + last],
    ]


def test_handles_empty_input(spark, vocabulary):
    assert collect_dicts(pack_documents(make_documents_df(spark, []), vocabulary)) == []


def test_query_packs_every_token_exactly_once(
    spark, sample_dir, sample_texts, vocabulary
):
    doc_ids, texts = zip(*sample_texts)
    expected_ids = dict(zip(doc_ids, reference_token_ids(vocabulary, texts)))
    packed_counts = Counter()
    for segment in sort_and_check_contiguous(queries.packing(spark, sample_dir), 2048):
        token_ids = np.array(expected_ids[segment["doc_id"]], "<u4")
        assert (segment["start"], segment["doc_tokens"]) == (
            packed_counts[segment["doc_id"]],
            len(token_ids),
        )
        assert segment["ids_crc32"] == zlib.crc32(
            token_ids[segment["start"] :][: segment["length"]]
        )
        packed_counts[segment["doc_id"]] += segment["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected_ids.items()
    }
