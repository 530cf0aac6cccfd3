"""Lexer for source code and configuration assignments that appear anywhere in a text."""

import re
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET = re.compile(
    rf"""
    \b(?:name|key)=["']({_NAME})["'][ \t]++value=                  # <add key="name" value=
    | (?:\#define|\bENV)[ \t]++({_NAME})[ \t]++(?!=)               # ENV name
    | (?<![\w.-])--({_NAME})(?:=|[ \t]++(?!-))                     # --name
    | \([ \t]*+["']({_NAME})["'][ \t]*+,                           # setenv("name",
    | <({_NAME})>(?=[^<>\n]++</)                                   # <name>
    | (?<![\w.])(?<!\w-)({_NAME})["']?\]?[ \t]*+                   # name, "name" or table["name"]
      (?::[ \t]*+&?[\w.\[\]]++[ \t]++=(?!=) | := | => | <- | \+= | =(?!=) | :(?!:|//))
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""[ \t]*+(?:\(\s*+)?(?:
    [bfruBFRU@]{0,2}(?:"{3}((?s:.*?))"{3} | '{3}((?s:.*?))'{3}
                      | "((?:\\.|[^"\\\n])*+)" | '((?:\\.|[^'\\\n])*+)' | `([^`\n]*+)`)
    | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;:=(){}\[\]<>&])++=*+)(?![(\[])
    )""",
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.(?=[ \t]*+[$"']))\s*+|[ \t]*+(?=["'])"""
)
_INTERPOLATION = re.compile(r"[$#]?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)")


class Assignment(NamedTuple):
    """An assigned ``name``, the spans of its value's literals, and the assignments it references."""

    name: str
    literals: list[tuple[int, int]]
    sources: list[int]
    quoted: bool


def parse_assignments(text: str) -> list[Assignment]:
    """Return all assignments in order. ``sources`` holds indices into the returned list.

    A value is one or more concatenated terms. A term is a quoted string, a bare word as in
    configuration files, or a previously assigned name, which resolves to its latest value. Names
    may also be interpolated as ``$name``, ``${name}`` or ``{name}``. Function calls aren't literals.

    A value may contain what looks like another assignment. A concatenated term belongs only to the
    first assignment that reaches it, which keeps parsing linear in the length of the text.
    """
    assignments: list[Assignment] = []
    index_by_name: dict[str, int] = {}
    seen_operator_ends: set[int] = set()
    for target in _ASSIGNMENT_TARGET.finditer(text):
        name = target[target.lastindex]
        literals, quoted = [], False
        refs = [name] if target[0].endswith("+=") and name in index_by_name else []
        term = _TERM.match(text, target.end())
        while term:
            start, end = term.span(term.lastindex)
            if term["bare"] in index_by_name:
                refs.append(term["bare"])
            else:
                quoted |= term["bare"] is None
                for interpolation in _INTERPOLATION.finditer(text, start, end):
                    if interpolation[interpolation.lastindex] in index_by_name:
                        refs.append(interpolation[interpolation.lastindex])
                        literals.append((start, interpolation.start()))
                        start = interpolation.end()
                literals.append((start, end))
            operator = _CONCAT_OPERATOR.match(text, term.end())
            # Adjacent strings concatenate, but a quote after a bare word closes an outer string.
            is_concatenated = operator and (operator[0].strip() or term["bare"] is None)
            if not is_concatenated or operator.end() in seen_operator_ends:
                break
            seen_operator_ends.add(operator.end())
            term = _TERM.match(text, operator.end())
        literals = [(start, end) for start, end in literals if start < end]
        assignments.append(
            Assignment(name, literals, [index_by_name[ref] for ref in refs], quoted)
        )
        index_by_name[name] = len(assignments) - 1
    return assignments
