"""Detect credentials in text using regex patterns and assignment analysis.

Patterns match values that look like secrets. Assignment analysis finds values used as secrets:
constants are propagated through variables, so a literal is scored by the most sensitive variable
it flows into and by that variable's full value.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    when,
)

from claimsflow.llm.assignments import parse_assignments
from claimsflow.llm.batches import iter_values
from claimsflow.llm.corpus import AliasedFrame

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*PATTERNS, "literal")

# (regex, sensitivity weight) pairs, matched against a variable name's space-separated words.
_SENSITIVE_NAMES = (
    (
        r"\b(file|path|dir|url|name|id|type|length|size|count|label|prompt|field|header|env)$",
        0.0,
    ),
    (r"(password|passwd|passphrase|passcode|secret|apikey)\b|\b(pwd|psk)\b", 1.0),
    (
        r"\b(api|private|access|account|signing|encryption|master|auth|license|ssh) key\b",
        1.0,
    ),
    (r"token\b|\b(credentials?|creds|authorization|bearer)\b", 0.9),
    (r"\b(pass|pw|auth|dsn|salt|pin)\b", 0.75),
    (r"\bkey\b", 0.5),
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Placeholder and template values that are not real secrets.
_PLACEHOLDER = re.compile(
    r"(?i:change_?me|example|placeholder|redacted|required|optional|undefined|your[\w -]*)"
    r"|[xX*.#_-]+|<.*>|[$#]?\{.*\}|%\(?\w+[%)]s?|\$[A-Z_]+"
)
_DOTTED_NAME = re.compile(r"[a-z_]+(\.[A-Za-z_]+)+")
_CHARACTER_CLASSES = tuple(
    map(re.compile, (r"[a-z]", r"[A-Z]", r"[0-9]", r"[^A-Za-z0-9\s.]"))
)
_MIN_LENGTH, _AMPLE_LENGTH = 6, 20
# Every pattern match and assignment contains one of these, so other texts can skip the lexer.
_PREFILTER_PATTERN = r"""[=:<]|--|#define|ENV|\([ \t]*["']|AKIA|[0-9a-f]{24}"""
_FINDING_TYPE = "struct<start: int, rank: int, end: int, name: string, score: double, match_start: int>"


class _ConstantSummary(NamedTuple):
    """Scoring features of a constant. Unlike its text, they stay bounded under concatenation."""

    length: int
    classes: frozenset[int]
    quoted: bool

    def plausibility(self) -> float:
        """Return a score from 0 to 1, higher for long, quoted values with mixed character classes."""
        if self.length < _MIN_LENGTH:
            return 0.0
        evidence = (
            0.15 * len(self.classes)
            + 0.3 * self.length / _AMPLE_LENGTH
            + 0.2 * self.quoted
        )
        return min(0.15 + evidence, 1.0)


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``, ``name``, ``score``, ``match_start``).

    Offsets are in code points, zero-based and end-exclusive, and cover the secret's value. Findings
    are sorted by start, then in ``KINDS`` order. ``PATTERNS`` matches are always included, with a
    score of 1 and no name; matches of different kinds may overlap. A ``literal`` is included if it
    scores at least ``min_score`` and no ``assign`` match has the same span. For ``assign`` matches,
    ``match_start`` is the offset of the keyword. For other kinds it equals ``start``.

    Null or empty text has no secrets. Only ``text`` is read, so rows are scanned independently. See
    ``claimsflow.llm`` for the handling of other columns and empty tables.
    """
    table = AliasedFrame(docs, "text")
    text = make_valid_utf8("text")
    scan_udf = arrow_udf(_scan, f"array<{_FINDING_TYPE}>")
    findings = F.filter(
        scan_udf(when(text.rlike(_PREFILTER_PATTERN), text)),
        lambda finding: finding.score >= min_score,
    )
    secrets = transform(
        sort_array(findings),
        lambda finding: struct(
            lit(list(KINDS))[finding["rank"]].alias("kind"),
            *(
                finding[field].alias(field)
                for field in ("start", "end", "name", "score")
            ),
            finding["match_start"].alias("match_start"),
        ),
    )
    return table.restore(table.rows, secrets=secrets)


def _scan(texts: pa.Array) -> pa.Array:
    findings = []
    for text in iter_values(texts):
        matches = list(_find_pattern_matches(text or ""))
        assign_spans = {
            (start, end) for start, rank, end, *_ in matches if KINDS[rank] == "assign"
        }
        literals = [
            finding
            for finding in _find_secret_literals(text or "")
            if (finding[0], finding[2]) not in assign_spans
        ]
        findings.append(matches + literals)
    position_fields = dict.fromkeys(("start", "rank", "end"), pa.int32())
    detail_fields = {"name": "string", "score": "double", "match_start": "int32"}
    return pa.array(findings, pa.list_(pa.struct(position_fields | detail_fields)))


def _find_pattern_matches(text: str) -> Iterator[tuple]:
    for rank, (pattern, min_length) in enumerate(PATTERNS.values()):
        for match in re.finditer(pattern, text):
            if len(match[1]) >= min_length:
                yield match.start(1), rank, match.end(1), None, 1.0, match.start()


def _find_secret_literals(text: str) -> Iterator[tuple]:
    """Score literals by folding constants, then propagating each variable's score to its sources."""
    assignments = parse_assignments(text)
    summaries: list[_ConstantSummary] = []
    scored_names: list[tuple[float, str]] = []
    for name, literals, sources, quoted in assignments:
        literals[:] = [
            span for span in literals if _is_constant(text[slice(*span)], quoted)
        ]
        literal_text = "".join(text[start:end] for start, end in literals)
        parts = [summaries[source] for source in sources]
        classes = frozenset(
            i
            for i, pattern in enumerate(_CHARACTER_CLASSES)
            if pattern.search(literal_text)
        )
        summary = _ConstantSummary(
            min(len(literal_text) + sum(part.length for part in parts), _AMPLE_LENGTH),
            classes.union(*(part.classes for part in parts)),
            quoted or any(part.quoted for part in parts),
        )
        summaries.append(summary)
        scored_names.append(
            (_score_name_sensitivity(name) * summary.plausibility(), name)
        )

    for index in reversed(range(len(assignments))):
        score, name = scored_names[index]
        if score > 0:
            for source in assignments[index].sources:
                scored_names[source] = max(scored_names[source], scored_names[index])
            for start, end in assignments[index].literals:
                yield start, KINDS.index("literal"), end, name, score, start


def _is_constant(literal: str, quoted: bool) -> bool:
    return not _PLACEHOLDER.fullmatch(literal) and (
        quoted or not _DOTTED_NAME.fullmatch(literal)
    )


def _score_name_sensitivity(name: str) -> float:
    words = " ".join(_NAME_WORD.findall(name)).lower()
    return next(
        (weight for pattern, weight in _SENSITIVE_NAMES if re.search(pattern, words)),
        0.0,
    )
