"""Arrow batches of documents as numpy arrays: bounded blocks, words and their hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# White space between words: the space and the control characters \t to \r.
SPACES = b" \t\n\x0b\x0c\r"
# Bytes of text handled at once. One longer text makes a block of its own.
BLOCK_BYTES = 2 << 20

_RANDOM = np.random.default_rng(20_11).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _RANDOM.copy()
_FOLDED[65:91] = _RANDOM[97:123]
_BASE = 0x9E3779B97F4A7C15


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``size`` bytes; nulls become empty texts."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        filled = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, column, filled)
        ends = np.cumsum(pc.binary_length(filled).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def replace_texts(documents: DataFrame, new_texts: Callable[[pa.RecordBatch], list[str]], size: int = BLOCK_BYTES) -> DataFrame:
    """The documents with the column text replaced, and n_chars, if there, set to the new length.

    ``new_texts`` gets a block with all columns and returns a text for each of its rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=size):
            texts = pa.array(new_texts(block), pa.string())
            block = block.set_column(block.schema.get_field_index("text"), "text", texts)
            at = block.schema.get_field_index("n_chars")
            yield block if at < 0 else block.set_column(at, "n_chars", pc.utf8_length(texts).cast(block.column(at).type))

    return documents.mapInArrow(run, documents.schema)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large-string array without nulls, and the offset of each text in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1] - offsets[0], offsets[0])
    return data, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(length, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 2**64))


class Words(NamedTuple):
    """Words of a block of texts, in order."""

    hashes: np.ndarray  # 64 bits a word, equal for equal words
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # the byte after its last one
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Split the texts at white space; ``fold_case`` makes A-Z equal to a-z."""
    solid = np.ones(256, bool)
    solid[list(SPACES)] = False
    inside = solid[data]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    before[edges], after[edges - 1] = False, False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = _powers(1 << (n - 1).bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _RANDOM)[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring words (by the position of its first word)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out = mix(out * np.uint64(_BASE) + hashes[k:k + n])
    return out


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]
                  ) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows that are sorted by integer keys, as tables of whole groups with the groups' bounds.

    Only the last group of a batch waits for the next batch, so memory holds one
    batch and one group.
    """
    rest: list[pa.RecordBatch] = []

    def split(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[0] = True
        for key in keys:
            v = table.column(key).to_numpy()
            new[1:] |= v[1:] != v[:-1]
        return np.append(np.flatnonzero(new), table.num_rows)

    for batch in batches:
        if not batch.num_rows:
            continue
        if rest and all(rest[0].column(k)[0] == batch.column(k)[batch.num_rows - 1] for k in keys):
            rest.append(batch)  # all of it belongs to the group that waits
            continue
        table = pa.Table.from_batches([*rest, batch]).combine_chunks()
        bounds = split(table)
        if len(bounds) > 2:
            yield table.slice(0, bounds[-2]), bounds[:-1]
        rest = table.slice(bounds[-2]).to_batches()
    if rest:
        table = pa.Table.from_batches(rest).combine_chunks()
        yield table, split(table)


def binary_rows(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    """Binary values as numpy arrays of ``dtype``."""
    return [np.frombuffer(v, dtype) for v in column.to_pylist()]
