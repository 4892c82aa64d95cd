"""Attempt resolution over hand-built fetch logs, one request per retry pattern."""

from __future__ import annotations

from datetime import datetime, timedelta

from storetrace.operators import attempts
from storetrace.sources.tables import SCHEMAS

T0 = datetime(2026, 2, 1)
GOOD_PAGE = '<meta name="appstore:store_id" content="s1">'
GALAXY_OK = '{"SellerInfo": {"sellerTradeName": "Caf\\u00e9 Ltd"}}'


def log(spark, rows):
    full = []
    for fid, (store, bid, kind, attempt, status, body, error) in enumerate(rows, start=1):
        full.append((fid, store, bid, kind, f"https://x.example/{bid}/{attempt}", attempt, status, body,
                     error, T0 + timedelta(minutes=attempt)))
    return spark.createDataFrame(full, SCHEMAS["fetch_log"])


ROWS = [
    ("android", "ok1", "page", 1, 200, GOOD_PAGE, None),
    ("android", "retry", "page", 1, None, None, "timeout"),
    ("android", "retry", "page", 2, 200, GOOD_PAGE, None),
    ("android", "dead", "page", 1, 404, None, "HTTP 404"),
    ("android", "dead", "page", 2, 404, None, "HTTP 404"),
    ("android", "dead", "page", 3, 404, None, "HTTP 404"),
    ("android", "empty", "page", 1, 200, "", None),
    ("amazon", "empty", "page", 1, 200, "", None),
    ("amazon", "open", "page", 1, 403, None, "HTTP 403"),
    ("zeasn", "late", "page", 1, 500, None, "HTTP 500"),
    ("zeasn", "late", "page", 2, 500, None, "HTTP 500"),
    ("zeasn", "late", "page", 3, 500, None, "HTTP 500"),
    ("zeasn", "late", "page", 4, 200, GOOD_PAGE, None),
    ("galaxy", "g1", "lookup", 1, 200, "<html>denied</html>", None),
    ("galaxy", "g1", "lookup", 2, None, GALAXY_OK, None),
    ("galaxy", "gnull", "lookup", 1, 200, '{"SellerInfo": null}', None),
    ("apple", "a1", "lookup", 1, 400, None, "HTTP 400"),
    ("apple", "a1", "lookup", 2, 200, '{"results": []}', None),
]


def test_outcomes(spark):
    df = log(spark, ROWS)
    df = df.unionByName(df.where("bundle_id = 'retry'"))      # a re-loaded copy of two captures
    got = {(r.store, r.bundle_id): r for r in attempts.resolve_attempts(df).collect()}
    assert (got[("android", "ok1")].outcome, got[("android", "ok1")].attempt) == ("ok", 1)
    retry = got[("android", "retry")]
    assert (retry.outcome, retry.attempt, retry.status_code, retry.attempts) == ("ok", 2, "200", 2)
    assert (got[("android", "dead")].outcome, got[("android", "dead")].status_code) == ("failed", "N/A")
    assert got[("android", "empty")].outcome == "pending"      # an empty page is no success here
    assert got[("amazon", "empty")].outcome == "ok"            # ... but is for amazon
    assert got[("amazon", "open")].outcome == "pending"
    assert got[("zeasn", "late")].outcome == "failed"          # success only beyond the limit
    g1 = got[("galaxy", "g1")]
    assert (g1.outcome, g1.attempt, g1.status_code) == ("ok", 2, None)
    assert got[("galaxy", "gnull")].outcome == "pending"
    assert got[("apple", "a1")].outcome == "failed"            # apple has one attempt


def test_counts_and_retries(spark):
    resolved = attempts.resolve_with_fields(log(spark, ROWS), fields=())
    counts = {(r.store, r.kind): (r.ok, r.failed, r.pending)
              for r in attempts.outcome_counts(resolved).collect()}
    assert counts[("android", "page")] == (2, 1, 1)
    retries = {(r.store, r.bundle_id): (r.url, r.next_attempt)
               for r in attempts.retry_requests(resolved).collect()}
    assert retries == {("android", "empty"): ("https://x.example/empty/1", 2),
                       ("amazon", "open"): ("https://x.example/open/1", 2),
                       ("galaxy", "gnull"): ("https://x.example/gnull/1", 2)}


def test_winning_fields(spark):
    resolved = {(r.store, r.bundle_id): r for r in attempts.resolve_with_fields(log(spark, ROWS)).collect()}
    assert resolved[("android", "retry")].fields.page.store_id == "s1"
    assert resolved[("galaxy", "g1")].fields.seller.trade_name == "Café Ltd"
