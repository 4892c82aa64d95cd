"""Allow and block lists for URLs: a blocked Bloom filter in front of an exact join.

A listed address is a host and the beginning of a path; it covers the host's subdomains
too. All listed addresses set bits in a filter whose size is bounded, which goes to
every task. A URL has one possible address for each combination of host labels and path length
that the list knows. Those that pass the filter, true hits and a few false ones, meet the list in a join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

WORDS = 8  # of 64 bits in a block; a key sets one bit in each
KEYS_PER_BLOCK = 32
MOST_BLOCKS = 1 << 19  # 32 MB: a longer list gets more false hits, which the join removes

# Hosts or beginnings of paths with what becomes of them; the longest that fits a URL decides.
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


class BloomFilter:
    """A set of texts that may claim to hold others, but never misses one."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @staticmethod
    def bits(keys: list[str], n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each key, and the bit that it sets in each of the block's words."""
        hashes = np.fromiter((xxh64_intdigest(k) for k in keys), np.uint64, len(keys))
        places = np.fromiter((xxh64_intdigest(k, 1) for k in keys), np.uint64, len(keys))
        shifts = (places[:, None] >> (np.arange(WORDS, dtype=np.uint64) * np.uint64(6))) & np.uint64(63)
        return (hashes % np.uint64(n_blocks)).astype(np.int64), np.uint64(1) << shifts

    def may_hold(self, keys: list[str]) -> np.ndarray:
        block, bits = self.bits(keys, len(self.blocks))
        return ((self.blocks[block] & bits) == bits).all(axis=1)


def build_filter(addresses: DataFrame) -> BloomFilter:
    """The filter of the column ``address``: tasks set bits, Spark joins them, the driver gets 32 MB at most."""
    n_blocks = min(MOST_BLOCKS, addresses.count() // KEYS_PER_BLOCK + 1)
    names = [f"w{k}" for k in range(WORDS)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = BloomFilter.bits(batch.column("address").to_pylist(), n_blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), *(pa.array(w) for w in bits.view(np.int64).T.copy())], ["block", *names])

    found = (addresses.select("address").mapInArrow(run, ", ".join(f"{c} long" for c in ["block", *names]))
             .groupBy("block").agg(*(F.expr(f"bit_or({c})").alias(c) for c in names)).toArrow())
    blocks = np.zeros((n_blocks, WORDS), np.uint64)
    blocks[found.column("block").to_numpy()] = np.stack([found.column(c).to_numpy() for c in names], axis=1).view(np.uint64)
    return BloomFilter(blocks)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty without ``://``."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", k), F.lit("")) for k in (1, 2))
    return F.translate(host, capitals, capitals.lower()), path


def possible_addresses(host: str, path: str, shapes: dict[int, list[int]]) -> list[str]:
    """What of a URL may stand in a list; ``shapes`` has the listed path lengths by number of host labels."""
    labels = host.split(".")
    return [".".join(labels[-n:]) + path[:length] for n, lengths in shapes.items() if n <= len(labels) for length in lengths if length <= len(path)]


def match_urls(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """What the list says about each page's URL.

    ``pages`` has page_id and url; ``listed`` has address (text: a host, or a host and the
    beginning of a path) and verdict. Returns one row per page: page_id, host, path,
    rule (the longest address that fits, of equally long ones the last by name, else null) and verdict (its own; "allow"
    without one). An address that is listed twice counts with its greater verdict, so
    "block" wins. A URL that is null or has no ``://`` has an empty host and path and fits no
    address. Other columns are ignored and repeated rows stay.
    """
    spark = pages.sparkSession
    listed = listed.where("address > ''").groupBy("address").agg(F.max("verdict").alias("listed_verdict"))
    slash = F.instr("address", "/")
    host_part = F.when(slash > 0, F.expr("left(address, instr(address, '/') - 1)")).otherwise(F.col("address"))
    # As many pairs as listed addresses differ in form, whatever their number.
    shapes: dict[int, list[int]] = defaultdict(list)
    for labels, length in listed.select(F.size(F.split(host_part, r"\.")), F.length("address") - F.length(host_part)).distinct().collect():
        shapes[labels].append(length)
    known = spark.sparkContext.broadcast(build_filter(listed))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [possible_addresses(h, p, shapes) for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            keys = [k for own in found for k in own]
            hits = np.flatnonzero(known.value.may_hold(keys)) if keys else np.zeros(0, np.int64)
            rows = pa.array(np.repeat(np.arange(len(found)), [len(own) for own in found])[hits])
            yield pa.RecordBatch.from_arrays([batch.column("host").take(rows), batch.column("path").take(rows), pa.array([keys[k] for k in hits], pa.string())],
                                             ["url_host", "url_path", "address"])

    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = (urls.where("host > ''").select("host", "path").distinct().mapInArrow(run, "url_host string, url_path string, address string")
             .join(listed, "address").groupBy("url_host", "url_path")
             .agg(F.max(F.struct(F.length("address"), "address", "listed_verdict")).alias("longest")))
    return urls.join(rules, (F.col("host") == F.col("url_host")) & (F.col("path") == F.col("url_path")), "left").select(
        "page_id", "host", "path", F.col("longest.address").alias("rule"), F.coalesce("longest.listed_verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules that the URLs of the table pages fall under."""
    return match_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), spark.createDataFrame(RULES, "address string, verdict string"))
