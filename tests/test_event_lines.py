from datetime import datetime

import pytest

from claimsflow.sources.event_lines import read_event_lines
from tests.comparison import collect_sorted_tuples

VALID_LINES = """{"event_id": "E1", "event_timestamp": "2025-07-14T16:07:36", "extra": 1}

 \t
{"event_id": "E2", "event_timestamp": "yesterday"}
"""

# Synthetic JSON record, intentionally truncated.
MALFORMED_LINE = ' {"event_id": "E3"'


def test_skips_blank_lines_and_captures_malformed_lines(spark, tmp_path):
    (tmp_path / "events.jsonl").write_text(VALID_LINES + MALFORMED_LINE)
    events = read_event_lines(spark, str(tmp_path))
    assert collect_sorted_tuples(
        events.select("event_id", "event_timestamp", "bad_line")
    ) == [
        ("E1", datetime(2025, 7, 14, 16, 7, 36), None),
        ("E2", None, None),
        (None, None, MALFORMED_LINE),
    ]


def test_strict_mode_fails_on_malformed_line_even_for_count(spark, tmp_path):
    (tmp_path / "sound.jsonl").write_text(VALID_LINES)
    assert read_event_lines(spark, str(tmp_path), strict=True).count() == 2
    (tmp_path / "broken.jsonl").write_text(MALFORMED_LINE)
    with pytest.raises(Exception, match="Malformed event line"):
        read_event_lines(spark, str(tmp_path), strict=True).count()
