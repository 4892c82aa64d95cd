"""Connected components of a table of links, and comparisons within groups in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from storetrace.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns a, b: long) with the smallest node they reach.

    Returns (node, component) for every node that has a link to another one;
    nulls and links of a node to itself are ignored, repeated links are harmless.

    Each round moves every node's neighbours to the smallest of them, first
    those above the node and then those below it. The links become stars within
    a number of rounds that grows with the logarithm of the longest chain. Rounds
    are joins and minima on the node, so a node with very many links is
    pre-aggregated and its join can be split. A round ends in a table in the
    shared folder: lost executors recompute one round at most.
    """
    spark = links.sparkSession
    base = run_dir(spark, "components")
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    turn = 0
    while True:
        path = f"{base}/{turn}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        if _stars(edges):
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        turn += 1
        edges = _below(_above(edges)).distinct()


def _stars(edges: DataFrame) -> bool:
    """Whether every node either has one link, to a smaller node, or only links to larger ones."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    others = ends.groupBy("node").agg((F.sum("below") + F.max("above")).alias("roles")).where("roles > 1")
    return others.agg(F.count("*")).first()[0] == 0


def _above(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _below(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select("u", F.col("m").alias("v")).unionByName(moved)


def reach(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of n items the first item it reaches; ``near(i, others)`` flags those linked to i."""
    roots, left = np.arange(n), np.arange(n)
    while len(left):
        head, left = left[0], left[1:]
        queue = [head]
        while queue and len(left):
            hit = near(queue.pop(), left)
            roots[left[hit]] = head
            queue.extend(left[hit].tolist())
            left = left[~hit]
    return roots


def grouped_components(members: DataFrame, size: int, values: Callable[[DataFrame], DataFrame],
                       compare: Callable[[Iterable], Iterator]) -> DataFrame:
    """Components of all links within groups, as comparing every pair of a group would give them.

    ``members`` has the columns key, doc and n (how many rows the key has). If it also
    has head, the first doc of the key, this need not be looked up.
    ``values`` takes a table with the column doc and returns what is compared of
    these documents. ``compare`` gets rows sorted by key, i and j through
    mapInArrow; among the rows of each (key, i, j) it links (a, b) so that all
    that reach each other by links do so by those it returns. The column component
    tells what is known to be joined: rows may be named by it, and links within
    one component left out.

    Similar documents share many keys. So each document is first compared once,
    among those that share most keys with the same first document, which mostly
    joins a large group. Only keys that still hold several components, and rows
    that have not all met, are then compared by themselves: the rows outside the
    key's largest component with one block of ``size`` rows, and those that this
    leaves apart with all blocks. Then r such rows among n take about 2 r n / size rows.
    """
    base = run_dir(members.sparkSession, "groups")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{base}/{name}")
        return members.sparkSession.read.parquet(f"{base}/{name}")

    def meet(rows: DataFrame) -> DataFrame:
        return (rows.select("key", "doc", "component", "i", "j").join(values(rows.select("doc")), "doc")
                .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "doc").mapInArrow(compare, "a long, b long"))

    homes = written(_homes(members, 2 * size), "homes")
    members = members.select("key", "doc", "n")
    found = connected_components(meet(_home_blocks(homes)))
    for turn, blocks in enumerate((F.lit(1), F.ceil(F.col("n") / size))):
        rows = members if turn == 0 else members.where(F.col("n") > size)
        left = written(_unsettled(rows.join(homes, "doc"), found, size), f"left-{turn}")
        if left.isEmpty():
            break
        links = meet(_apart_blocks(left, size, blocks))
        for end in ("a", "b"):  # only links between components are news
            links = links.join(found.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
        links = written(links.where("a <> b").distinct(), f"links-{turn}")
        if not links.isEmpty():
            united = connected_components(links)
            found = written(
                found.join(united.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component", "left")
                .select("node", F.coalesce("whole", "component").alias("component"))
                .unionByName(united.join(found, "node", "left_anti")), f"found-{turn}")
    return found


def _homes(members: DataFrame, size: int) -> DataFrame:
    """For each doc its head, the first document of most of its keys, and its block of about ``size`` such docs."""
    if "head" not in members.columns:
        members = members.join(members.groupBy("key").agg(F.min("doc").alias("head")), "key")
    homes = members.groupBy("doc").agg(F.mode("head", deterministic=True).alias("head"))
    blocks = homes.groupBy("head").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    return homes.join(blocks, "head").withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))


def _home_blocks(homes: DataFrame) -> DataFrame:
    """The documents of each block together with their head."""
    others = homes.where("doc <> head").select(F.col("head").alias("key"), "doc", F.col("block").alias("j"), "blocks")
    heads = others.select("key", F.col("key").alias("doc"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j")).distinct()
    return others.drop("blocks").unionByName(heads).withColumn("i", F.lit(0)).withColumn("component", F.col("doc"))


def _unsettled(rows: DataFrame, found: DataFrame, size: int) -> DataFrame:
    """The rows of keys with several components, unless all of the key were in one block; apart: outside the largest one.

    Each key's rows are cut into blocks of about ``size`` (own), which different tasks can take.
    """
    blocks = F.ceil(F.col("n") / size).cast("int")
    labelled = (rows.join(found.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
                .withColumn("own", F.pmod(F.xxhash64("doc"), blocks).cast("int")))
    counted = labelled.groupBy("key", "n", "component").agg(
        F.count("*").alias("rows"), F.min("head").alias("least"), F.max("head").alias("most"), F.min("block").alias("low"), F.max("block").alias("high"))
    keys = (counted.groupBy("key", "n").agg(
        F.max_by("component", F.struct("rows", "component")).alias("main"), (F.sum("rows") - F.max("rows")).alias("others"),
        ((F.min("least") == F.max("most")) & (F.min("low") == F.max("high"))).alias("met"))
        .where("others > 0 and not met").drop("met").withColumn("own", F.explode(F.sequence(F.lit(0), blocks - 1))))
    return labelled.join(keys, ["key", "n", "own"]).select("key", "doc", "n", "own", "component", "others", (F.col("component") != F.col("main")).alias("apart"))


def _apart_blocks(left: DataFrame, size: int, blocks: Column) -> DataFrame:
    """Let each block of a key's rows that are apart meet the first ``blocks`` blocks of all its rows."""
    last, last_apart = blocks.cast("int") - 1, F.ceil(F.col("others") / size).cast("int") - 1
    everyone = left.withColumn("i", F.col("own")).where(F.col("i") <= last).withColumn("j", F.explode(F.sequence(F.lit(0), last_apart)))
    apart = left.where("apart").withColumn("i", F.explode(F.sequence(F.lit(0), last))).where("i <> own").withColumn(
        "j", F.pmod(F.xxhash64("doc"), last_apart + 1).cast("int"))
    return everyone.unionByName(apart)


def block_pairs(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Deal out the rows of each key (column n: how many it has) so that any two of them meet.

    A key with at most ``size`` rows is one block. A larger one is cut into
    blocks by a hash of the column doc (its block: own). Every pair i <= j of
    blocks becomes a group of rows, so no group holds more than two blocks. The
    result is partitioned and sorted by the keys, i and j.
    """
    return (rows.withColumn("blocks", F.ceil(F.col("n") / size).cast("int"))
            .withColumn("own", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("blocks", "other", "n")
            .repartition(*keys, "i", "j").sortWithinPartitions(*keys, "i", "j", "doc"))
