"""Packing of documents into training sequences, in order, with few cuts and little padding.

The tokens of neighbouring documents form one stream, and a dynamic program cuts
it into windows. It may cut where a document ends, at a small price where a
sentence ends, and at a higher one inside a sentence, and it minimises padding
plus prices. The best earlier cut for each place is kept in a monotone queue, so
the work grows with the number of places only.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from storetrace.llm.batches import text_blocks
from storetrace.llm.tokens import byte_letters

WINDOW = 2048
END_ID = 1  # closes each document
SENTENCE_PRICE, INNER_PRICE = 4, 24  # of a cut, in tokens of padding
INNER_STEP = 64  # a document may be cut after every so many tokens

# How the byte-level vocabulary splits text before it merges.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def byte_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Encoding of a byte-level tokenizer file, and which ids end a sentence."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = {letter: b for b, letter in byte_letters().items()}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    ends = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
    ends[[i for token, i in ranks.items() if token.rstrip(b" ")[-1:] in (b".", b"!", b"?", b"\n")]] = True
    return tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special), ends


def choose_cuts(places: np.ndarray, prices: np.ndarray, window: int = WINDOW) -> list[int]:
    """Cuts from the first to the last of the sorted places that cost least.

    A window of n tokens is padded to ``window`` unless n is a power of two. No
    two neighbouring places may lie farther apart than ``window``.
    """
    at, price = places.tolist(), prices.tolist()
    cost, before = [0], [0]
    number = {at[0]: 0}
    powers = [1 << k for k in range(window.bit_length() - 1)]
    queue = deque([(at[0], 0)])  # (cost + place, number), both rising: the best start of a padded window comes first
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - window:
            queue.popleft()
        best, start = queue[0]
        best += window - here
        for power in powers:
            k = number.get(here - power)
            if k is not None and cost[k] < best:
                best, start = cost[k], k
        best += price[j]
        cost.append(best)
        before.append(start)
        number[here] = j
        while queue and queue[-1][0] >= best + here:
            queue.pop()
        queue.append((best + here, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return [at[k] for k in reversed(cuts)]


def _places(lengths: np.ndarray, tokens: np.ndarray, ends: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and at which price."""
    total = len(tokens)
    prices = np.full(total + 1, -1, np.int64)
    prices[::INNER_STEP] = INNER_PRICE
    if last:  # so that the rest can end in windows without padding
        for rest in range(1, min(total, 2 * WINDOW)):
            if rest & (rest - 1) == 0 or rest & (rest + 1) == 0:
                prices[total - rest] = INNER_PRICE
    prices[np.flatnonzero(ends[tokens]) + 1] = SENTENCE_PRICE
    prices[np.cumsum(lengths)] = 0
    prices[0] = 0
    places = np.flatnonzero(prices >= 0)
    return places, prices[places]


def _pack(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, ends = byte_encoding(path)
        sequence = TaskContext.get().partitionId() << 40
        # Pieces that are not packed yet: document, tokens before the piece, all its tokens, ids.
        waiting: list[tuple[int | None, int, int, np.ndarray]] = []

        def emit(last: bool) -> pa.RecordBatch:
            nonlocal waiting, sequence
            lengths = np.array([len(p[3]) for p in waiting])
            tokens = np.concatenate([p[3] for p in waiting])
            cuts = choose_cuts(*_places(lengths, tokens, ends, last))
            if not last:
                cuts.pop()  # the last window stays open for the next documents
            firsts = np.concatenate([[0], np.cumsum(lengths)])
            bounds = np.unique(np.concatenate([cuts, firsts[firsts <= cuts[-1]]]))
            owner = np.searchsorted(firsts, bounds[:-1], side="right") - 1
            window = np.searchsorted(cuts, bounds[:-1], side="right") - 1
            before, totals = (np.array([p[k] for p in waiting], np.int64) for k in (1, 2))
            docs = pa.array([p[0] for p in waiting], pa.int64()).take(pa.array(owner))
            inside = bounds[:-1] - firsts[owner]
            raw = tokens.astype("<u4")
            out = pa.RecordBatch.from_arrays(
                [docs, pa.array(before[owner] + inside), pa.array(np.diff(bounds)),
                 pa.array([raw[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()), pa.array(totals[owner]),
                 pa.array(sequence + window), pa.array(bounds[:-1] - np.array(cuts)[window])],
                ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts) - 1
            rest = [(p, max(0, cuts[-1] - f)) for p, f in zip(waiting, firsts) if f + len(p[3]) > cuts[-1]]
            waiting = [(p[0], p[1] + skip, p[2], p[3][skip:]) for p, skip in rest]
            return out

        for block in text_blocks(batches):
            for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), np.uint32(END_ID))
                waiting.append((doc_id, 0, len(ids), ids))
            yield emit(last=False)
        if waiting:
            yield emit(last=True)

    return run


def pack_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pack all texts into sequences of at most 2,048 tokens.

    ``documents`` needs doc_id (integer or null) and text; other columns are ignored.
    ``tokenizer_file`` is a byte-level BPE file that every worker can open. A
    document is its ids and the id 1; null and empty texts are that id alone.
    Returns one row per piece of a document: doc_id, start (its ids before the
    piece), length, token_ids (unsigned little-endian 32-bit integers),
    doc_tokens, sequence_id and offset (place in the sequence).

    Documents keep their order within a partition. Each task packs its own
    documents and carries at most one open sequence from block to block; there
    is no shuffle. Repeated rows are packed as often as they stand in the table.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _pack(tokenizer_file), "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of the table documents with a checksum of their ids.

    The tokenizer file defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
