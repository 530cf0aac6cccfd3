import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from claimsflow.llm import line_dedup, queries
from claimsflow.llm.line_dedup import remove_shared_lines
from claimsflow.llm.patience import find_common_blocks
from tests.llm import corpora
from tests.llm.corpora import (
    row_multiset,
    collect_dicts,
    make_documents_df,
    collect_and_check_passthrough,
    random_text,
    rank,
    with_conflicting_columns,
)
from tests.workload import workload


def reference_diff(left, right):
    """Return the aligned positions of two (position, line) lists, recounting lines in each range."""
    if not (left and right):
        return []
    if left[0][1] == right[0][1]:
        return [(left[0][0], right[0][0]), *reference_diff(left[1:], right[1:])]
    if left[-1][1] == right[-1][1]:
        return [*reference_diff(left[:-1], right[:-1]), (left[-1][0], right[-1][0])]
    occurrences = [
        [
            [i for i, (_, candidate) in enumerate(side) if candidate == line]
            for side in (left, right)
        ]
        for line in {line for _, line in left}
    ]
    unique = [
        (in_left, in_right)
        for in_left, in_right in occurrences
        if len(in_left) == len(in_right) == 1
    ]
    chains = [[]]
    for pair in sorted(
        pair for positions in unique or occurrences for pair in zip(*positions)
    ):
        extendable = [chain for chain in chains if not chain or chain[-1][1] < pair[1]]
        chains.append([*max(reversed(extendable), key=len), pair])
    aligned, left_start, right_start = [], 0, 0
    for i, j in max(reversed(chains), key=len):
        aligned += [
            *reference_diff(left[left_start:i], right[right_start:j]),
            (left[i][0], right[j][0]),
        ]
        left_start, right_start = i + 1, j + 1
    return aligned and aligned + reference_diff(left[left_start:], right[right_start:])


def reference_line_runs(lines):
    """Yield the shortest run of 2+ non-blank lines totalling 20+ bytes from each start, with positions.

    Runs without a line shorter than 20 bytes are skipped.
    """
    non_blank = [
        (pos, line, len(line.encode())) for pos, line in enumerate(lines) if line
    ]
    for start in range(len(non_blank)):
        for end in range(start + 2, len(non_blank) + 1):
            positions, run, sizes = zip(*non_blank[start:end])
            if sum(sizes) >= 20:
                if min(sizes) < 20:
                    yield run, set(positions)
                break


def brute_force(rows):
    """Return a multiset of (doc_id, kept_text) after aligning with all earlier overlapping documents."""
    documents = sorted(
        {row for row in rows if row[1] is not None}, key=lambda row: rank(row[0])
    )
    lines = {
        row: [line.strip(" \t\r") for line in row[1].split("\n")] for row in documents
    }
    postings, kept_texts = defaultdict(list), {}
    for row in documents:
        for key in {*lines[row], *(run for run, _ in reference_line_runs(lines[row]))}:
            postings[key].append(row)

    def find_aligned_positions(row, candidate, removed):
        positions = [pos for pos in range(len(lines[row])) if pos not in removed]
        remaining = [lines[row][pos] for pos in positions]
        blocks = [
            slice(start, start + size)
            for start, _, size in find_common_blocks(remaining, lines[candidate])
        ]
        return {
            pos for block in blocks if any(remaining[block]) for pos in positions[block]
        }

    for row in documents:
        doc_freqs, sizes = defaultdict(dict), Counter()
        for pos, line in enumerate(lines[row]):
            if line:
                doc_freqs[postings[line][0]][pos] = len(postings[line])
                sizes[postings[line][0]] += len(line.encode())
        sources = [
            doc
            for doc in sizes
            if doc != row and sizes[doc] >= min(20, sizes.total() / 2)
        ]
        sources.sort(key=lambda doc: (min(doc_freqs[doc].values()), rank(doc[0])))
        removed = find_aligned_positions(row, sources[0], set()) if sources else set()
        candidates = [(doc, doc_freqs[doc].keys()) for doc in sources]
        candidates += [
            (postings[run][0], positions)
            for run, positions in reference_line_runs(lines[row])
        ]
        matches = [
            find_aligned_positions(row, doc, removed)
            for doc, positions in candidates
            if doc != row and positions - removed
        ]
        removed = removed.union(*matches)
        shared_bytes = Counter()
        for line in lines[row]:
            shared_bytes.update(dict.fromkeys(postings[line], len(line.encode())))
        earlier = documents[: documents.index(row)]
        overlapping = [
            doc for doc in earlier if shared_bytes[doc] >= min(20, sizes.total() / 2)
        ]
        removed = removed.union(
            *[find_aligned_positions(row, doc, removed) for doc in overlapping]
        )
        kept_texts[row] = "\n".join(
            line for pos, line in enumerate(row[1].split("\n")) if pos not in removed
        )
    return Counter((row[0], kept_texts.get(row)) for row in rows)


def get_deduped_texts(spark, rows):
    results = collect_dicts(remove_shared_lines(make_documents_df(spark, rows)))
    return {row["doc_id"]: row["kept_text"] for row in results}


@pytest.mark.parametrize(
    "one, other, blocks",
    [
        ("abc", "abc", [(0, 0, 3)]),
        ("", "abc", []),
        ("xabcy", "pqabc", [(1, 2, 3)]),
        ("abcXY", "XYabc", [(0, 2, 3)]),
        ("1--U--2", "3--U--4", [(1, 1, 5)]),
        ("1--2", "3---4", [(1, 1, 2)]),
        ("1----U2", "3U----4", [(5, 1, 1)]),
        ("1a2U3a4", "5a6U7a8", [(1, 1, 1), (3, 3, 1), (5, 5, 1)]),
    ],
)
def test_patience_diff_anchors_on_unique_lines(one, other, blocks):
    assert find_common_blocks(one, other) == blocks


def test_common_blocks_are_equal_and_ordered_on_both_sides():
    rng = random.Random(0)
    for _ in range(300):
        left, right = (rng.choices(range(25), k=rng.randrange(40)) for _ in range(2))
        blocks = find_common_blocks(left, right)
        assert all(left[i : i + size] == right[j : j + size] for i, j, size in blocks)
        assert all(
            i + size <= next_i and j + size <= next_j
            for (i, j, size), (next_i, next_j, _) in pairwise(blocks)
        )


def test_patience_diff_matches_reference():
    rng = random.Random(1)
    for _ in range(1000):
        lines = range(rng.randrange(2, 30))
        left, right = (rng.choices(lines, k=rng.randrange(60)) for _ in range(2))
        actual = [
            (i + n, j + n)
            for i, j, size in find_common_blocks(left, right)
            for n in range(size)
        ]
        assert actual == reference_diff([*enumerate(left)], [*enumerate(right)])


def test_patience_diff_handles_long_chain_of_dependent_anchors():
    steps = range(20_000)
    left = [line for step in steps for line in (step + 1, step, "ours")]
    right = [line for step in steps for line in (step + 1, "theirs", step)]
    assert sum(size for *_, size in find_common_blocks(left, right)) == 2 * len(steps)


def test_removes_short_line_only_when_documents_otherwise_overlap(spark):
    notice = "All rights reserved by the author."
    shared = random_text(1, 10)
    rows = [
        (1, f"{notice}\n{random_text(2, 12)}\nYes."),
        (2, f"{random_text(3, 12)}\n\n{shared}\nYes."),
        (3, f"own\n\n  {shared}\r\nYes.\nend\n{notice}"),
    ]
    assert get_deduped_texts(spark, rows) == dict(rows) | {3: "own\nend"}


def test_removes_reordered_blocks(spark):
    block_a = random_text(1, 36)
    block_b = random_text(2, 24)
    assert (
        get_deduped_texts(
            spark, [(1, f"{block_a}\n{block_b}"), (2, f"{block_b}\nown\n{block_a}")]
        )[2]
        == "own"
    )


def test_deduplicates_block_shared_by_many_documents(spark):
    rows = [(n, f"{random_text(1, 60)}\nsigned {n}") for n in range(300)]
    assert get_deduped_texts(spark, rows) == {
        n: f"signed {n}" for n in range(300)
    } | dict(rows[:1])


def test_removes_short_lines_first_seen_in_different_documents(spark):
    menu = ["Home page", "About us", "Contact"]
    block = "\n".join(menu)
    rows = [(n, f"{random_text(n, 12)}\n{line}") for n, line in enumerate(menu)]
    rows += [
        (3, block),
        (4, block),
        (5, f"{random_text(5, 12)}\n{block}"),
        (6, f"Home page\n{random_text(6, 12)}\nAbout us\nown\nContact"),
        (7, f"Home page\nAbout us\n{random_text(7, 12)}"),
    ]
    expected_changes = {4: "", 5: random_text(5, 12), 6: f"{random_text(6, 12)}\nown"}
    assert get_deduped_texts(spark, rows) == dict(rows) | expected_changes


def test_aligns_with_documents_that_lack_first_occurrence_of_shared_lines(spark):
    notice = "All rights reserved by the author."
    rows = [
        (1, notice),
        (2, f"{random_text(2, 12)}\nYes."),
        (3, f"{notice}\n{random_text(3, 12)}\nYes."),
        (4, f"{notice}\nown\nYes."),
        (5, f"{notice}\n" * 6 + "five"),
        (6, f"{notice}\n" * 6 + "six"),
    ]
    deduped = get_deduped_texts(spark, rows)
    assert (deduped[3], deduped[4], deduped[6]) == (
        f"{random_text(3, 12)}\nYes.",
        "own",
        "six",
    )


def test_random_boilerplate_matches_brute_force(spark):
    rng = random.Random(2)
    boilerplate = [
        f"{n}{'.' * rng.choice([0, 2, 4, 7, 11, 22])}" for n in range(150)
    ] + [""] * 20
    rows = [
        (
            n,
            "\n".join(
                rng.choices(
                    [*boilerplate, *[random_text(n, 3)] * 20], k=rng.randrange(1, 16)
                )
            ),
        )
        for n in range(400)
    ]
    assert Counter(get_deduped_texts(spark, rows).items()) == brute_force(rows)


def test_frequent_lines_do_not_cause_quadratic_shuffle(spark):
    notice = "All rights reserved by the author."
    rows = [(0, notice), (1, "Yes.")]
    for n in range(1, 601):
        rare_line = f"A line that just two documents have, number {n}."
        rows += [
            (2 * n, rare_line),
            (2 * n + 1, f"{rare_line}\n{notice}\nown {n}\nYes."),
        ]
    with workload(spark) as metrics:
        deduped = get_deduped_texts(spark, rows)
    expected_changes = {2 * n + 1: f"own {n}" for n in range(2, 601)}
    assert deduped == dict(rows) | expected_changes | {3: "own 1\nYes."}
    assert metrics.rows_shuffled < 100 * len(rows)


def test_search_split_into_many_tiles_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_TILE_LINES", 60)
    rng = random.Random(3)
    boilerplate = [f"{n}{'.' * rng.choice([0, 2, 4, 7, 22])}" for n in range(40)] + [
        ""
    ] * 8
    rows = [
        (
            n,
            "\n".join(
                rng.choices(
                    [*boilerplate, *[random_text(n, 3)] * 20], k=rng.randrange(1, 20)
                )
            ),
        )
        for n in range(300)
    ]
    assert Counter(get_deduped_texts(spark, rows).items()) == brute_force(rows)


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = corpora.edge_case_rows()
    results = collect_and_check_passthrough(
        remove_shared_lines(
            with_conflicting_columns(make_documents_df(spark, rows), "kept_text")
        )
    )
    assert row_multiset(results, "doc_id", "kept_text") == brute_force(rows)
    assert {(8, 0), (9, 1)} <= row_multiset(results, "doc_id", "n_lines").keys()


def test_handles_empty_input(spark):
    assert get_deduped_texts(spark, []) == {}


def test_query_matches_brute_force_and_preserves_distinct_lines(
    spark, sample_dir, sample_texts
):
    actual = row_multiset(
        collect_dicts(queries.line_dedup(spark, sample_dir)), "doc_id", "kept_text"
    )
    assert actual == brute_force(sample_texts) != Counter(sample_texts)

    def get_distinct_lines(rows):
        return {line.strip() for _, text in rows for line in text.split("\n")} - {""}

    assert get_distinct_lines(actual) == get_distinct_lines(sample_texts)
