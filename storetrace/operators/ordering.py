"""Order-dependent picks: first/last row per key and greatest value per key.

Spark rows have no order, so every "first" is defined by explicit order
columns. Picks are expressed as aggregations (``min_by``/``max_by`` over a
struct) wherever the order is ascending: they combine on the map side, so a
key holding a third of all rows is reduced to one row per task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_ordered(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   keep: str = "first") -> DataFrame:
    """First (or last) row per key in ``order``; rows with a null key give no row.

    The order columns should make rows unique within a key (a row number or
    (file_rank, row_ord)), otherwise ties are broken arbitrarily.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    cols = df.columns
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    pick = F.min_by(row, rank) if keep == "first" else F.max_by(row, rank)
    return (df.where(present).groupBy(*keys).agg(pick.alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in cols]))


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows per key in an arbitrary (mixed-direction) order.

    For small, bounded groups; Spark plans ``row_number() <= n`` with a
    partial group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def greatest_url(rows: DataFrame, key: str = "bundle_id", url: str = "developer_url",
                 store: str = "source_store") -> DataFrame:
    """Per ID, the row with the greatest URL in binary order; ties go to the first store name.

    Null URLs count as ''. Each ID has at most one row per store, so groups
    are bounded by the number of stores.
    """
    rows = rows.withColumn(url, F.coalesce(F.col(url), F.lit("")))
    return top_per_key(rows, [key], [F.col(url).desc(), F.col(store).asc()]).select(key, url, store)
