"""Matching app names to candidate developer domains from captured search hits.

The search itself happens outside the engine: :func:`search_queries` produces
the queries, and the fetcher's results come back as a ``search_hits`` table of
(app_name, query, query_ord, hit_rank, href). From there the job ranks,
de-duplicates and filters the hits, scores each (name, domain) pair and picks
one URL per name. Every pick is a per-name aggregation (``min_by``/``max_by``
over a struct), combined on the map side before the shuffle.

Hits per name are bounded by design: a few query variations per name times
``k`` results per query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetrace.functions.similarity import sequence_ratio_udf, token_set_ratio_udf
from storetrace.functions.text import normalize_name, search_variations, url_domain, url_slug, words

# Hosts never accepted as a developer site: stand-ins for the encyclopedia and
# for the channel store's own pages.
ENCYCLOPEDIA_HOST = "encyclo.example.org"
STORE_HOST = "channels.tvstore.example"
BLOCKED_HOSTS = (ENCYCLOPEDIA_HOST, STORE_HOST)
HITS_PER_QUERY = 5

HIT_COLUMNS = ["app_name", "query", "query_ord", "hit_rank", "href"]
SCORE_COLUMNS = ["app_name", "href", "position", "seq", "token", "shared", "partial", "acronym",
                 "score"]


def _not_blocked(href: Column, blocked: Sequence[str]) -> Column:
    ok = F.length(href) > 0
    for host in blocked:
        ok = ok & ~href.contains(host)
    return ok


def pending_names(catalog: DataFrame, name_col: str = "appName",
                  url_col: str = "appstore_developer_url") -> DataFrame:
    """Distinct non-empty names of catalog rows whose URL is null (all names without a URL column)."""
    rows = catalog.where(F.col(url_col).isNull()) if url_col in catalog.columns else catalog
    return (rows.where(F.length(F.col(name_col)) > 0)
            .select(F.col(name_col).alias("app_name")).distinct())


# Columns that may hold a catalog's page URL; the first one present is used.
URL_COLUMNS = ("url", "URL", "link", "website", "domain")


def url_column(catalog: DataFrame) -> str | None:
    """The column with the catalog's page URLs, or None."""
    return next((c for c in URL_COLUMNS if c in catalog.columns), None)


def waiting_names(catalog: DataFrame, column: str, url_col: str = "appstore_developer_url") -> DataFrame:
    """Names in the page URLs of ``column`` without a developer URL, with the rows that wait for each."""
    rows = catalog.where(F.col(url_col).isNull()) if url_col in catalog.columns else catalog
    return (rows.select(url_slug(column).alias("app_name")).where(F.col("app_name") != "")
            .groupBy("app_name").agg(F.count("*").alias("rows")))


def pick_quality(catalog: DataFrame, picks: dict[str, DataFrame], names: DataFrame) -> DataFrame:
    """How often each way to pick a URL gives one, and the site that the catalog knows.

    ``picks`` holds (app_name, href) by method; ``names`` the searched names. Only
    names with a known site are tested.
    """
    url = F.col("appstore_developer_url")
    known = (catalog.where((F.btrim(url) != "") & (url != "N/A"))
             .select(F.col("appName").alias("app_name"), url_domain(F.lower(url)).alias("site")).distinct())
    tested = names.where(F.col("app_name") != "").select("app_name").distinct().join(known, "app_name", "left_semi")
    chosen = None
    for method, rows in picks.items():
        rows = rows.where(F.col("href") != "").select(F.lit(method).alias("method"), "app_name",
                                                      url_domain(F.lower("href")).alias("site"))
        chosen = rows if chosen is None else chosen.unionByName(rows)
    counts = (chosen.join(tested, "app_name", "left_semi")
              .join(known.withColumn("right", F.lit(1)), ["app_name", "site"], "left")
              .groupBy("method").agg(F.count("*").alias("picked"), F.count("right").alias("correct")))
    methods = tested.agg(F.count("*").alias("names")).select(
        F.explode(F.array(*map(F.lit, picks))).alias("method"), "names")
    return methods.join(counts, "method", "left").select(
        "method", "names", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("picked", "correct")])


def url_coverage(catalog: DataFrame, name_col: str = "appName",
                 url_col: str = "appstore_developer_url") -> DataFrame:
    """One row: catalog rows with a URL, rows without one, and distinct names still to search."""
    url, name = F.col(url_col), F.col(name_col)
    pending = F.when(url.isNull() & (F.length(name) > 0), name)
    return catalog.agg(F.count(url).alias("with_url"),
                       F.count_if(url.isNull()).alias("without_url"),
                       F.count_distinct(pending).alias("pending"))


def search_queries(names: DataFrame) -> DataFrame:
    """(app_name, query_ord, query) for each name's ordered search variations."""
    return names.select("app_name", F.posexplode(search_variations(F.col("app_name")))
                        .alias("query_ord", "query"))


def top_hits(hits: DataFrame, k: int = HITS_PER_QUERY) -> DataFrame:
    """Distinct hits ranked within the first ``k`` of their query."""
    return hits.where(F.col("hit_rank") <= k).select(*HIT_COLUMNS).distinct()


def drop_blocked_hits(hits: DataFrame, blocked: Sequence[str] = BLOCKED_HOSTS) -> DataFrame:
    """Distinct hits with a non-empty URL that contains none of the blocked hosts."""
    return hits.where(_not_blocked(F.col("href"), blocked)).select(*HIT_COLUMNS).distinct()


def candidate_hits(hits: DataFrame, k: int = HITS_PER_QUERY,
                   blocked: Sequence[str] = BLOCKED_HOSTS) -> DataFrame:
    """Per name, each URL's first appearance in (query_ord, hit_rank) order, filtered and ranked.

    ``position`` is the 1-based rank among the kept candidates of the name
    (equal ranks under one name, from two queries sharing a slot, go by URL).
    """
    first = (hits.where((F.col("hit_rank") <= k) & F.col("href").isNotNull())
             .groupBy("app_name", "href")
             .agg(F.min(F.struct("query_ord", "hit_rank")).alias("_o")))
    kept = first.where(_not_blocked(F.col("href"), blocked))
    w = Window.partitionBy("app_name").orderBy("_o", "href")
    return kept.select("app_name", "href", url_domain("href").alias("domain"),
                       F.row_number().over(w).alias("position"))


def overlap_features(cands: DataFrame) -> DataFrame:
    """Shared words, long-word bonus and acronym bonus of each (name, domain) pair."""
    name_words = words("app_name")
    common = F.array_intersect(name_words, words("domain"))
    initials = F.array_join(F.transform(name_words, lambda w: F.substring(w, 1, 1)), "")
    acronym = F.when((F.size(name_words) >= 2)
                     & (F.instr(normalize_name("domain"), initials) > 0), F.lit(0.7)) \
        .otherwise(F.lit(0.0))
    partial = F.when(F.exists(common, lambda w: F.length(w) > 3), F.lit(0.8)).otherwise(F.lit(0.0))
    return cands.withColumn("shared", F.size(common).cast("int")) \
        .withColumn("partial", partial).withColumn("acronym", acronym)


def score_candidates(cands: DataFrame) -> DataFrame:
    """Sequence and token-set similarity, overlap features and the weighted score per candidate.

    Everything but the URL's position depends on the name and the domain alone, so each such pair is
    scored once, whatever the number of its URLs.
    """
    pairs = cands.groupBy("app_name", "domain").agg(F.collect_list(F.struct("href", "position")).alias("_urls"))
    feats = overlap_features(pairs)
    scored = feats.withColumn("seq", sequence_ratio_udf(normalize_name("app_name"),
                                                        normalize_name("domain"))) \
        .withColumn("token", token_set_ratio_udf(F.col("app_name"), F.col("domain")))
    score = (F.lit(0.2) * F.col("seq") + F.lit(0.4) * F.col("token")
             + F.lit(0.3) * F.col("partial") + F.lit(0.1) * F.col("acronym"))
    return scored.withColumn("score", score).select("*", F.inline("_urls")).select(*SCORE_COLUMNS)


def accept_candidates(scored: DataFrame) -> DataFrame:
    """Candidates passing any acceptance threshold."""
    return scored.where((F.col("seq") >= 0.4) | (F.col("token") >= 0.5)
                        | (F.col("partial") >= 0.5) | (F.col("score") >= 0.4)
                        | (F.col("shared") > 0))


def pick_first_allowed(hits: DataFrame, k: int = HITS_PER_QUERY,
                       blocked: Sequence[str] = (ENCYCLOPEDIA_HOST,)) -> DataFrame:
    """Per name, the first hit that is non-empty and not blocked, or null."""
    top = hits.where(F.col("hit_rank") <= k)
    allowed = _not_blocked(F.coalesce(F.col("href"), F.lit("")), blocked)
    return top.groupBy("app_name").agg(
        F.min_by("href", F.when(allowed, F.struct("query_ord", "hit_rank", "href"))).alias("href"))


def pick_by_containment(hits: DataFrame, k: int = HITS_PER_QUERY) -> DataFrame:
    """Per name, the first hit whose normalised domain contains the normalised name, else the first."""
    top = hits.where((F.col("hit_rank") <= k) & (F.length(F.col("href")) > 0))
    contains = F.instr(normalize_name(url_domain("href")), normalize_name("app_name")) > 0
    return top.groupBy("app_name").agg(
        F.min_by("href", F.struct(~contains, F.col("query_ord"), F.col("hit_rank"), F.col("href")))
        .alias("href"))


def pick_by_score(accepted: DataFrame, fallback: DataFrame) -> DataFrame:
    """Per name, the accepted URL with most shared words, then best score, then earliest position.

    Names without an accepted candidate take ``fallback``'s URL (which may be null).
    """
    best = accepted.groupBy("app_name").agg(
        F.max_by("href", F.struct("shared", "score", -F.col("position"))).alias("_best"))
    return fallback.join(best, "app_name", "left").select(
        "app_name", F.coalesce("_best", "href").alias("href"))


def attach_urls(catalog: DataFrame, picks: DataFrame, name_col: str = "appName") -> DataFrame:
    """Every catalog row with the URL picked for its app name (null when none)."""
    p = picks.select(F.col("app_name").alias(name_col), F.col("href").alias("picked_url"))
    return catalog.join(p, name_col, "left")


def backfill_urls(catalog: DataFrame, picks: DataFrame, name_col: str = "appName",
                  url_col: str = "appstore_developer_url") -> DataFrame:
    """Fill only null catalog URLs from the picks by app name; other rows never change."""
    p = picks.select(F.col("app_name").alias(name_col), F.col("href").alias("_pick"))
    return catalog.join(p, name_col, "left").withColumn(
        url_col, F.coalesce(F.col(url_col), F.col("_pick"))).drop("_pick")
