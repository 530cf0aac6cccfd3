"""Small test corpora and shared test helpers. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimsflow.session import create_small_df

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally or that need special quoting.
CONFLICTING_COLUMNS = (
    "_0 _3 _other_hash a.b `tick` bits copy cut digest doc_rank first node row space spans vector"
).split()


def random_text(
    seed: int,
    num_words: int,
    words_per_line: int = 12,
    letters: str = "abcdefghijklmnopé",
) -> str:
    """Generate lines of random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def edge_case_rows() -> Rows:
    """Return null, empty and very long texts, duplicate rows, IDs and texts, and shared passages."""
    passage = random_text(1, 72)
    long_text = random_text(2, 60_000)
    return [
        (7, f"{random_text(3, 36)}\n{passage}\n{random_text(4, 24)}"),
        (-5, f"{passage}\n{random_text(5, 60)}"),
        (8, None),
        (9, ""),
        (10, " \t\r\n\x0b\x0c "),
        (11, "word"),
        (12, long_text),
        (13, f"{random_text(6, 30)}\n{long_text[-2000:]}"),
        (14, random_text(7, 80)),
        (14, random_text(7, 80)),
        (15, random_text(7, 80)),
        (16, random_text(8, 70)),
        (16, random_text(9, 70)),
        (17, "again " * 300),
        (18, "\0" * 150 + "𝄞 日本語 \x1c" * 30),
        (2**62, f"  {passage.replace(' ', '  ')}\t"),
        (None, passage),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Rows, num_partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return create_small_df(spark, records, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Assert that column names are unique and collect all rows as dictionaries."""
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().to_pylist()


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect all rows and assert that ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = collect_dicts(df)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def row_multiset(rows: Iterable[dict], *columns: str) -> Counter:
    """Return a multiset of the rows projected onto ``columns``. Struct arrays become nested tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(tuple(item.values()) for item in value)
            if isinstance(value, list)
            else value
        )

    return Counter(tuple(to_hashable(row[name]) for name in columns) for row in rows)


def find_true_spans(mask: Iterable[int]) -> tuple[tuple[int, int], ...]:
    """Return the half-open ``(start, end)`` span of each maximal run of truthy values."""
    padded = [False, *map(bool, mask), False]
    boundaries = [i for i in range(len(padded) - 1) if padded[i] != padded[i + 1]]
    return tuple(zip(boundaries[::2], boundaries[1::2]))


def rank(doc_id: int | None) -> float:
    """Return a sort key that orders IDs with nulls last."""
    return float("inf") if doc_id is None else doc_id


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node."""
    node_components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if node_components[src] is not node_components[dst]:
            merged = node_components[src] | node_components[dst]
            for node in merged:
                node_components[node] = merged
    return node_components
