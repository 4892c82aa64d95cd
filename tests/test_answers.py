"""Answers to submitted IDs while sheets and captures arrive in any order; all rows are made up for the test."""

from __future__ import annotations

import random

from storetrace.sources.tables import SCHEMAS
from storetrace.streaming.answers import follow_answers, found_urls, latest_answers
from test_job_rows import CAPTURES, IDS, capture, sheet

MORE = [
    capture(20, "amazon", "B00WAITING", None, status=403, error="HTTP 403"),
    capture(21, "android", "com.late.app", "<p>", attempt=2),
    capture(22, "android", "com.late.app", '<meta name="appstore:developer_url" content="https://first.example">', attempt=1),
    capture(23, "android", "com.late.app", "<p>", attempt=4),
]
SHEET = sheet([*IDS, "B00WAITING", "com.late.app", "com.red.app\n"])
EXPECTED = {
    ("com.red.app", "android"): ("found", "https://red.example"), ("com.red.app", "galaxy"): ("found", "https://star.example"),
    ("com.lost.app", "android"): ("failed", ""), ("com.lost.app", "galaxy"): ("waiting", ""),
    ("com.late.app", "android"): ("found", "https://first.example"), ("com.late.app", "galaxy"): ("waiting", ""),
    ("B00ABCDEFG", "amazon"): ("found", "https://river.example"), ("B00WAITING", "amazon"): ("waiting", ""),
    ("9NBLGGH4X", "microsoft"): ("found", "https://pane.example"), ("G12345", "samsung"): ("found", "https://sam.example"),
    ("12345678", "zeasn"): ("found", "https://zea.example"), ("12345678", "apple"): ("failed", ""),
    ("id123456", "apple"): ("found", "https://pear.example/seller"), ("vizio.tv", "android"): ("waiting", ""), ("vizio.tv", "galaxy"): ("waiting", ""),
}


def test_order_repeats_and_stops_change_nothing(spark, tmp_path):
    sheets, captures = str(tmp_path / "sheets"), str(tmp_path / "captures")
    steps = [(sheets, "app_ids", SHEET[:4]), (captures, "fetch_log", (CAPTURES + MORE)[:9]), (sheets, "app_ids", SHEET[4:] + SHEET[:2]),
             (captures, "fetch_log", (CAPTURES + MORE)[7:])]
    random.Random(1).shuffle(steps)
    for path in (sheets, captures):
        (tmp_path / path).mkdir()
    for k, (path, table, rows) in enumerate(steps):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(path)
        if k % 2:
            answers = follow_answers(spark, sheets, captures, str(tmp_path / "state"), files_per_batch=1)
    found = {(r["bundle_id"], r["store"]): (r["state"], r["developer_url"]) for r in answers.collect()}
    assert found == EXPECTED
    again = follow_answers(spark, sheets, captures, str(tmp_path / "state"))
    assert sorted(again.collect()) == sorted(answers.collect()) == sorted(latest_answers(spark, str(tmp_path / "state")).collect())
    assert found_urls(answers).count() == sum(state == "found" for state, _ in found.values())
