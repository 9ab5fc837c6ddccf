"""CSV ingest of events with difficult text and damaged records, all made up here."""

from __future__ import annotations

import csv
import datetime as dt
from collections import Counter
from decimal import Decimal

from clicklake.schema import EVENT_COLUMNS
from clicklake.sources.csv_events import load_csv_events

ROWS = [
    ("2025-03-01 10:00:00.000001", "view", "1", "audio.speaker", 'the "big", one', "9.50", "7", "s1", "2025-03-01 10:00:05"),
    ("2025-03-01 10:00:00 UTC", " cart ", "2", "two\nlines", "a\r\nb", "0.00", "", "s,2", "2025-03-01 10:00:05.5"),
    ("2025-03-01 10:00:00", "view", "3", "", "\\", "", "", "", "2025-03-02 00:00:00"),
    ("2025-03-01 10:00:00", "view", "3", "", "\\", "", "", "", "2025-03-02 00:00:00"),
]


def _write(path, columns: list[str], rows: list[dict], damaged: str = "") -> str:
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)
        file.write(damaged)
    return str(path)


def test_text_survives_and_damage_is_kept_aside(spark, tmp_path):
    rows = [dict(zip(EVENT_COLUMNS, r, strict=True)) for r in ROWS]
    damaged = '2025-03-01 11:00:00,view,4\nyesterday,view,5,,,1.00,,"s\n5",2025-03-01 10:00:00\n2025-03-01 11:00:00,view,six,,,,,,\n'
    first = _write(tmp_path / "march.csv", EVENT_COLUMNS, rows[:2], damaged)
    other = [{**r, "note": "x"} for r in rows[2:]]
    second = _write(tmp_path / "april.csv", ["note", *reversed(EVENT_COLUMNS)], other, "y\n")

    events, aside = load_csv_events(spark, [first, second], str(tmp_path / "parsed"), "events_in_test")
    assert Counter((r["file_name"], r["record"]) for r in aside.collect()) == Counter(
        [
            ("march.csv", "2025-03-01 11:00:00,view,4"),
            ("march.csv", 'yesterday,view,5,,,1.00,,"s\n5",2025-03-01 10:00:00'),
            ("march.csv", "2025-03-01 11:00:00,view,six,,,,,,"),
            ("april.csv", "y"),
        ]
    )
    shown = spark.sql("SELECT *, unix_micros(event_time) AS micros FROM events_in_test").collect()
    at = int(dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert Counter((r["micros"], *r[1:8]) for r in shown) == Counter(
        [
            (at + 1, "view", 1, "audio.speaker", 'the "big", one', Decimal("9.50"), 7, "s1"),
            (at, " cart ", 2, "two\nlines", "a\r\nb", Decimal("0.00"), None, "s,2"),
            *[(at, "view", 3, None, "\\", None, None, None)] * 2,
        ]
    )
    assert events.columns == EVENT_COLUMNS


def test_only_a_header(spark, tmp_path):
    path = _write(tmp_path / "empty.csv", EVENT_COLUMNS[:3], [])
    events, aside = load_csv_events(spark, [path], str(tmp_path / "parsed"), "events_in_test")
    assert events.columns == EVENT_COLUMNS
    assert events.count() == aside.count() == 0
