"""The manifest of a dataset against a plain tree; the documents are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from storetrace.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def path(levels: list[list[str]], i: int) -> list[tuple[str, str]]:
    out = []
    for level in levels[:-1]:
        run = level[i // 16 * 16:i // 16 * 16 + 16]
        out.append(("".join(run[:i % 16]), "".join(run[i % 16 + 1:])))
        i //= 16
    return out


@pytest.mark.parametrize("size", [1, 2, 15, 16, 17, 33, 255, 256])
@pytest.mark.parametrize("levels", [0, 2])
def test_nodes_stand_at_their_places_in_the_log(size, levels):
    levels = levels or manifest.height(size)
    nodes = [digest(str(k)) for k in range(size)]
    log = manifest.append_log(nodes, levels)
    for level in range(levels + 1):
        for k, node in enumerate(nodes):
            at = manifest.log_place(level, k, size) * 64
            assert log[at:at + 64] == node
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    assert all(manifest.fold(digest(str(k)), own) == log[-64:] for k, own in enumerate(manifest.siblings(log, size, levels)))


def test_proofs_equal_a_plain_tree(spark):
    sizes = {None: 1, "": 3, "a": 17, "b": 300, "é": 5000}  # one source holds most rows
    leaves = {s: [digest(f"{s}{k}") for k in range(n)] for s, n in sizes.items()}
    rows = [(k, s, leaf, digest("other") if k % 7 == 0 else None, "x") for s, own in leaves.items() for k, leaf in enumerate(own)]
    found = manifest.check_records(spark.createDataFrame(rows, "doc_id long, source string, leaf string, claim string, root string").repartition(7))
    trees = {s: tree(own) for s, own in leaves.items()}
    top = tree([t[-1][0] for t in trees.values()])
    expected = []
    for place, (s, levels) in enumerate(trees.items()):
        for k, leaf in enumerate(leaves[s]):
            whole = path(levels, k) + path(top, place)
            node = digest("other") if k % 7 == 0 else leaf
            for left, right in whole:
                node = digest(left + node + right)
            expected.append((k, leaf, levels[-1][0], top[-1][0], digest("".join(a + b for a, b in whole)), node, k % 7 != 0))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_repeated_rows_nulls_and_empty_tables(spark):
    schema = "doc_id long, source string, leaf string, claim string"
    rows = [(1, "a", digest("1"), None)] * 3 + [(None, None, digest("2"), None)]
    found = manifest.check_records(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 4 and all(r["verified"] for r in found)
    assert manifest.check_records(spark.createDataFrame([], schema)).count() == 0


def test_record_digest_tells_nulls_and_borders(spark):
    rows = spark.createDataFrame([("a", "bc", 1), ("ab", "c", 1), (None, "é", None), ("-", "é", None)], "x string, y string, z int")
    found = [r[0] for r in rows.select(manifest.record_digest(F.col("x"), F.col("y"), F.col("z"))).collect()]
    assert found == [digest(t) for t in ("1:a2:bc1:1", "2:ab1:c1:1", "-2:é-", "1:-2:é-")]
