"""Every job with an expected-result SQL statement returns exactly what the statement returns.

Each job runs on Spark over the test tables; the statement runs in DuckDB over
the same Parquet files. Both the scale-0.01 tables and the small ``odd`` copy
(nulls, repeated rows and keys) are used.
"""

from __future__ import annotations

import pytest

from table_checks import assert_same, data_dir, duck_for
from storetrace.plans import catalogs, crawl, enrichment, matching, routing

CASES = {
    "read_ids": (routing.read_ids, routing.READ_IDS_SQL),
    "clean_ids": (routing.clean_ids, routing.CLEAN_IDS_SQL),
    "route_ids": (routing.route_ids, routing.ROUTE_IDS_SQL),
    "unmatched_ids": (routing.unmatched_ids, routing.UNMATCHED_IDS_SQL),
    "routing_summary": (routing.routing_summary, routing.ROUTING_SUMMARY_SQL),
    "extract_id": (routing.extract_id, routing.EXTRACT_ID_SQL),
    "route_with_cache": (routing.route_with_cache, routing.ROUTE_WITH_CACHE_SQL),
    "current_routes": (routing.current_routes, routing.CURRENT_ROUTES_SQL),
    "upsert_route_cache": (routing.upsert_route_cache, routing.UPSERT_ROUTE_CACHE_SQL),
    "route_and_cache": (routing.route_and_cache, routing.ROUTE_WITH_CACHE_SQL),
    "write_routes": (routing.write_routes, routing.ROUTE_WITH_CACHE_SQL),
    "build_requests": (routing.build_requests, routing.BUILD_REQUESTS_SQL),
    "lookup_roku": (catalogs.lookup_roku, catalogs.LOOKUP_ROKU_SQL),
    "lookup_lg": (catalogs.lookup_lg, catalogs.LOOKUP_LG_SQL),
    "lookup_vizio": (catalogs.lookup_vizio, catalogs.LOOKUP_VIZIO_SQL),
    "catalog_misses": (catalogs.catalog_misses, catalogs.CATALOG_MISSES_SQL),
    "normalize_numeric_key": (catalogs.normalize_numeric_key, catalogs.NORMALIZE_NUMERIC_KEY_SQL),
    "read_catalog": (catalogs.read_catalog, catalogs.READ_CATALOG_SQL),
    "dedupe_ordered": (catalogs.dedupe_ordered, catalogs.DEDUPE_ORDERED_SQL),
    "connected_tv_registry": (catalogs.connected_tv_registry, catalogs.CONNECTED_TV_REGISTRY_SQL),
    "greatest_url": (catalogs.greatest_url, catalogs.CONNECTED_TV_REGISTRY_SQL),
    "overlay_history": (catalogs.overlay_history, catalogs.OVERLAY_HISTORY_SQL),
    "append_new_keys": (catalogs.append_new_keys, catalogs.APPEND_NEW_KEYS_SQL),
    "write_snapshot": (catalogs.write_snapshot, catalogs.CONNECTED_TV_REGISTRY_SQL),
    "export_csv": (catalogs.export_csv, catalogs.EXPORT_CSV_SQL),
    "resolve_attempts": (enrichment.resolve_attempts, enrichment.RESOLVE_ATTEMPTS_SQL),
    "outcome_counts": (enrichment.outcome_counts, enrichment.OUTCOME_COUNTS_SQL),
    "retry_requests": (enrichment.retry_requests, enrichment.RETRY_REQUESTS_SQL),
    "extract_lookup_json": (enrichment.extract_lookup_json, enrichment.EXTRACT_LOOKUP_JSON_SQL),
    "extract_seller_json": (enrichment.extract_seller_json, enrichment.EXTRACT_SELLER_JSON_SQL),
    "build_apple_page_requests": (enrichment.build_apple_page_requests,
                                  enrichment.BUILD_APPLE_PAGE_REQUESTS_SQL),
    "enrich_galaxy": (enrichment.enrich_galaxy, enrichment.ENRICH_GALAXY_SQL),
    "url_slug": (matching.url_slug, matching.URL_SLUG_SQL),
    "url_domain": (matching.url_domain, matching.URL_DOMAIN_SQL),
    "normalize_name": (matching.normalize_name, matching.NORMALIZE_NAME_SQL),
    "pending_names": (matching.pending_names, matching.PENDING_NAMES_SQL),
    "url_coverage": (matching.url_coverage, matching.URL_COVERAGE_SQL),
    "search_queries": (matching.search_queries, matching.SEARCH_QUERIES_SQL),
    "top_hits": (matching.top_hits, matching.TOP_HITS_SQL),
    "drop_blocked_hits": (matching.drop_blocked_hits, matching.DROP_BLOCKED_HITS_SQL),
    "candidate_hits": (matching.candidate_hits, matching.CANDIDATE_HITS_SQL),
    "overlap_features": (matching.overlap_features, matching.OVERLAP_FEATURES_SQL),
    "pick_first_allowed": (matching.pick_first_allowed, matching.PICK_FIRST_ALLOWED_SQL),
    "pick_by_containment": (matching.pick_by_containment, matching.PICK_BY_CONTAINMENT_SQL),
    "attach_urls": (matching.attach_urls, matching.ATTACH_URLS_SQL),
    "search_backlog": (matching.search_backlog, matching.SEARCH_BACKLOG_SQL),
    "page_cutoff": (crawl.page_cutoff, crawl.PAGE_CUTOFF_SQL),
    "explode_catalog_pages": (crawl.explode_catalog_pages, crawl.EXPLODE_CATALOG_PAGES_SQL),
    "store_failures": (enrichment.store_failures, enrichment.STORE_FAILURES_SQL),
    "write_failures": (enrichment.write_failures, enrichment.STORE_FAILURES_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    return path, duck_for(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, folder, name):
    path, con = folder
    job, sql = CASES[name]
    assert_same(job(spark, path), con, sql)
