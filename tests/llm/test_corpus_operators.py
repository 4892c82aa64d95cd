"""Each corpus operator against plain Python on small rows, odd ones included.

Texts, addresses, numbers and secrets here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import string
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storetrace.llm import language, licenses, lines, near_text, near_vectors, packing, pii, quality, scoring, tokens
from storetrace.llm.batches import sorted_groups, utf8
from storetrace.llm.components import _homes, _unsettled, grouped_components, reach

WORD = re.compile("[^\x20\x09-\x0d]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ba", "ko", "mi", "tu", "ser", "lan"], k=rng.randint(1, 3))) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, prose(5, 60)), (6, prose(5, 60)), (7, prose(5, 60) + " end"),
       (8, prose(8, 9000)), (9, "x" * 5000), (10, "Éa\x1cb ΣΑΣ <|endoftext|> don't 12½"), (5, prose(5, 60))]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, and columns named like those that operators return."""
    rows = [(i, t, None if i == 1 else "en", "s", -1, False, i) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, kept boolean, doc long")


def test_encoding_equals_the_tokenizers_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = []
    for i, text in ODD:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, tokens.encode_documents(documents, path).collect())) == sorted(expected)


def test_characters_that_unicode_versions_treat_differently():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library, encoder = Tokenizer.from_file(path), tokens.WordEncoder(path)
    library.no_padding(), library.no_truncation()
    odd = [chr(c) for c in (0x558, 0x58B, 0xC5C, 0x1DF6, 0x1C89, 0xA7CE, 0x10940, 0x10EC5, 0x11DB0, 0x130, 0x3A3, 0x2126)]
    pieces = {piece for c in odd for piece in (f"a{c}b", f"{c}\u0301x", f"1{c}", f"{c}'s")}
    encoder.learn(pieces)
    for piece in pieces:
        assert encoder.pieces[piece][0].split() == [str(i) for i in library.encode(piece, add_special_tokens=False).ids]


def test_licence_phrases_and_notices(spark):
    rows = [(1, "Released under the MIT License. Under the MIT-license!"), (2, "under the mit of license"), (3, None),
            (4, "Licensed under the GNU General Public License, version 3. CC BY-NC 4.0")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(found[1])[1:7] == (9, 2, 1, 5, "mit", "mit")
    assert tuple(found[2])[1:] == (5, 0, None, None, "", "", 0.0)
    assert tuple(found[3])[1:] == (0, 0, None, None, "", "", 0.0)
    assert found[4]["labels"] == "cc-by-nc,gpl-3" and found[4]["base_labels"] == "cc-by-nc"


def test_licence_file_headers():
    index = licenses.build_index()

    def labels(name: str, version: str) -> set[str]:
        text = (f"# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {name} Public License as "
                f"published by\n# the Free Software Foundation{version} of the License")
        return {n.label for _, n, _ in licenses.find_notices(text.lower().encode().translate(licenses._WORDS).split(), index)}

    assert labels("General", ", either version 3") == {"gpl-3"} and labels("General", "; either version 2") == {"gpl-2"}
    assert labels("General", "; version 2") == {"gpl-2"} and labels("Lesser General", "; either\n# version 2.1") == {"lgpl-2.1"}
    assert labels("Lesser General", ", either version 3") == {"lgpl-3"} and labels("Affero General", ", either version 3") == {"agpl-3"}
    assert labels("Library General", "; either version 2") == {"lgpl-2"}


@pytest.mark.parametrize(("text", "labels"), [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated", {"mit"}),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use", {"ofl"}),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of the Unicode data files and", {"unicode"}),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\n"
     "THE SOFTWARE IS PROVIDED \"AS IS\" AND", {"0bsd"}),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.", {"isc"}),
    ("// SPDX-License-Identifier: MIT", {"mit"}), ("SPDX-License-Identifier: MIT-0", {"mit-0"}),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", {"lgpl-2.1"}), ("released as GPLv3 code", {"gpl-3"}), ("LGPLv2.1 or later", {"lgpl-2.1"}),
    ("Distributed under the Boost Software License, Version 1.0.", {"boost"}), ("the Eclipse Public License v2.0 which", {"epl-2"}),
    ("under the terms of the GNU Free Documentation License, Version 1.3", {"gfdl"}), ("Text: CC BY 4.0", {"cc-by"}),
    ("Text: CC BY-SA 4.0, licensed under CC BY-SA", {"cc-by-sa"}), ("a boost for the software, by permission, without fee", set()),
])
def test_similar_licences_are_told_apart(text, labels):
    words = text.lower().encode().translate(licenses._WORDS).split()
    assert {n.label for _, n, _ in licenses.find_notices(words, licenses.build_index())} == labels


def components(sets: dict[int, set], percent: int) -> dict[int, int]:
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicate_texts_equal_brute_force(spark):
    texts = dict(ODD[:10])
    for k in range(20, 60):  # a chain of edits, so that links differ from groups
        words = texts.get(k - 1, prose(1, 80)).split()
        words[random.Random(k).randrange(80)] = f"new{k}"
        texts[k] = " ".join(words)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {}
    for i, text in texts.items():
        w = WORD.findall((text or "").lower() if i != 10 else text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    expected = components(sets, 80)
    found = near_text.near_duplicates(rows).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}


def shuffled_bytes(spark) -> dict[Path, int]:
    """The size of each shuffle file of the session."""
    folders = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    return {file: file.stat().st_size for folder in folders for file in Path(folder).glob("*/shuffle_*.data")}


def test_texts_without_a_near_copy_are_not_shuffled(spark):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(2000)) for _ in range(300)]
    rows = spark.createDataFrame([*enumerate(texts), (300, texts[7] + " end")], "doc_id long, text string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        before = shuffled_bytes(spark)
        found = {r["doc_id"]: r["component_id"] for r in near_text.near_duplicates(rows).collect()}
        moved = sum(size for file, size in shuffled_bytes(spark).items() if file not in before)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert found == {**{k: k for k in range(300)}, 300: 7}
    assert 0 < moved < sum(map(len, texts)) / 3


@pytest.mark.parametrize("marks, others", [(near_text.MARKS, 50), (1, 9900)])
def test_texts_are_picked_without_losing_a_wanted_one(spark, monkeypatch, marks, others):
    monkeypatch.setattr(near_text, "MARKS", marks)
    docs = spark.range(10_000).withColumnRenamed("id", "doc")
    found = {r["doc"] for r in near_text._mostly(docs, docs.where("doc % 100 = 0")).collect()}
    wanted = set(range(0, 10_000, 100))
    assert wanted <= found and len(found - wanted) <= others


def test_large_groups_are_joined_whole_and_in_proportion(spark):
    """Numbers are linked if they lie close; in each key, some lie apart from the rest."""
    rng = random.Random(4)
    rows = [(key, 10_000 * key + k) for key in range(3) for k in (*range(0, 900, 1 + key), *range(2000, 2040, 5), *range(2100, 2400, 3))]
    rng.shuffle(rows)
    met = spark.sparkContext.accumulator(0)

    def compare(width, batches):
        for table, bounds in sorted_groups(batches, ["key", "i", "j"]):
            docs, links = table.column("doc").to_numpy(), []
            met.add(len(docs))
            for start, stop in zip(bounds[:-1], bounds[1:]):
                own = docs[start:stop]
                roots = reach(len(own), lambda i, others: abs(own[others] - own[i]) <= width)
                links += zip(own.tolist(), own[roots].tolist())
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in links]), pa.array([y for _, y in links])], ["a", "b"])

    def components_of(rows: list[tuple[int, int]], width: int) -> dict[int, int]:
        table = spark.createDataFrame(rows, "key long, doc long")
        members = table.join(table.groupBy("key").agg(F.count("*").alias("n")), "key")
        found = grouped_components(members, 16, lambda docs: docs.distinct(), partial(compare, width)).collect()
        return {r["node"]: r["component"] for r in found}

    expected, before = {}, None
    for _, doc in sorted(rows, key=lambda r: r[1]):
        expected[doc] = expected[before] if before is not None and doc - before <= 3 else doc
        before = doc
    sizes = Counter(expected.values())
    assert components_of(rows, 3) == {doc: root for doc, root in expected.items() if sizes[root] > 1}

    met.value = 0
    close = [(0, doc) for doc in range(4000)]
    assert set(components_of(close, 4000).values()) == {0} and 4000 <= met.value <= 3 * 4000


def test_tasks_share_the_rows_of_a_large_key(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "32"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        # One key of 4,000 documents, of which every fourth is joined to the first one, and two small keys.
        members = spark.range(4000).selectExpr("7L as key", "id as doc", "4000L as n", "0L as head").union(
            spark.range(4000, 4004).selectExpr("id div 2 as key", "id as doc", "2L as n", "id div 2 * 2 as head"))
        homes = _homes(members, 128)
        found = spark.range(0, 4000, 4).selectExpr("id as node", "0L as component")
        left = _unsettled(members.drop("head").join(homes, "doc"), found, 64)
        rows = left.groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert sum(r["count"] for r in rows) == 4000 and max(r["count"] for r in rows) < 1000
        assert left.where("apart").count() == 3000
        assert "hashpartitioning(key" not in homes._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_a_large_group_of_near_copies_gives_about_one_link_a_document(spark, monkeypatch):
    original, rows = prose(3, 300).split(), []
    for k in range(400):  # each copy with two words of its own
        words = list(original)
        for at in random.Random(k).sample(range(300), 2):
            words[at] = f"own{k}x{at}"
        rows.append((k, " ".join(words)))
    compare, links = near_text._near_signatures, spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in compare(batches):
            links.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(near_text, "_near_signatures", counted)
    found = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0} and len(found) == 400
    assert 399 <= links.value <= 2 * 400


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 32))
    vectors = [centres[k % 6] + 0.25 * rng.standard_normal(32) for k in range(150)]
    vectors += [vectors[0], 3 * vectors[1], np.zeros(32)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [None] * 32), (902, [float("nan")] * 32), (903, [])]
    x = np.array(vectors[:-1])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    found = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    assert [found[k]["n_links"] for k in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert all(found[k]["kept"] and found[k]["n_links"] == 0 for k in (152, 900, 901, 902, 903))


def test_close_pairs_in_a_dense_group_are_found(spark):
    rng = np.random.default_rng(5)
    x = 1.53 * rng.standard_normal(32) + rng.standard_normal((3000, 32))  # cosines near 0.7
    x[1::50] = x[::50] + 0.45 * rng.standard_normal((60, 32))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in near_vectors.near_duplicate_vectors(rows, passes=8, window=16).collect()}
    assert sum(found.values()) >= 0.95 * expected.sum() > 50


def test_quality_statistics_and_junk(spark):
    good = [(k, prose(k, 80 + k % 50), "en", "a") for k in range(300)]
    junk = [(1000 + k, " ".join(w + "###" for w in prose(k, 90).split()), "en", "a") for k in range(20)]
    odd = [(2000, None, None, None), (2001, "a b c a b c\nx y\nx y\n", "en", None)]
    found = {r["doc_id"]: r for r in quality.judge_documents(
        spark.createDataFrame(good + junk + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[i]["kept"] for i, *_ in good) and not any(found[i]["kept"] for i, *_ in junk + odd)
    assert tuple(found[2001])[1:7] == (10, 10, 0, 1, 6, True)


def test_small_languages_are_judged_by_their_own_texts(spark):
    rows = [(k, prose(k, 90), "aa", "s") for k in range(150)] + [(200 + k, prose(k, 90).title(), "bb", f"s{k % 2}") for k in range(40)]
    junk = [(300 + k, " ".join(w + "###" for w in prose(k, 90).title().split()), "bb", "s0") for k in range(3)]
    table = spark.createDataFrame(rows + junk, "doc_id long, text string, lang string, source string")
    found = {r["doc_id"]: r["kept"] for r in quality.judge_documents(table).collect()}
    assert all(found[i] for i, *_ in rows) and not any(found[i] for i, *_ in junk)


def test_shared_lines_go(spark):
    rows = [(k, f" Shared line \nown {k}\n") for k in range(12)] + [(50, None), (51, "SHARED LINE")]
    found = {r["doc_id"]: tuple(r)[1:] for r in lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[3] == (3, 1, "own 3\n") and found[50] == (1, 0, "") and found[51] == (1, 1, "")


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    assert sorted(lines.PerfectHash.build(keys).places(keys)) == list(range(len(keys)))


def test_languages_and_scores_on_held_out_texts(spark):
    def other(seed: int) -> str:
        return prose(seed, 40).replace("a", "ö").replace("k", "z")

    rows = [(k, prose(k, 40) if k % 2 else other(k), "xx" if k % 2 else "yy") for k in range(80)] + [(90, None, "xx"), (91, "12 !", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_prototypes(table.where("doc_id < 40"))
    found = {r["doc_id"]: r for r in language.identify_languages(table, *model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[40:80])
    assert found[90]["lang_pred"] == found[91]["lang_pred"] == "und"
    scored = {r["doc_id"]: r["difference"] for r in scoring.score_documents(table, (F.col("lang") == "xx") & (F.col("doc_id") < 40)).collect()}
    assert max(scored[i] for i in range(41, 80, 2)) < min(scored[i] for i in range(40, 80, 2)) and scored[90] is None


def test_scores_know_rare_scripts_and_words(spark):
    common = "".join(map(chr, range(33, 127)))
    latin = [(k, f"{common} {prose(k, 60)}") for k in range(40)]
    texts = ["мир дом лес", "сад кот нос", "山水", "火土"]  # made up; each two are equally long
    rows = spark.createDataFrame(latin + [(100 + k, texts[k % 4]) for k in range(12)], "doc_id long, text string")
    marked = F.col("doc_id").isin(*range(20), 100, 102, 104, 106)
    found = {r["doc_id"]: r for r in scoring.score_documents(rows, marked).collect()}
    assert found[108]["difference"] < found[109]["difference"] and found[110]["difference"] < found[111]["difference"]
    assert found[108]["n_tokens"] == 3 and found[110]["n_tokens"] == 2


def test_packed_pieces_hold_every_token_once(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = sorted(packing.pack_documents(documents.where("doc_id <> 5"), path).collect(), key=lambda r: (r["doc_id"], r["start"]))
    for i, text in ODD:
        if i != 5:
            own = [r for r in pieces if r["doc_id"] == i]
            ids = np.frombuffer(b"".join(r["token_ids"] for r in own), "<u4").tolist()
            assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    ends: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= packing.WINDOW


def test_cuts_cost_least():
    rng = np.random.default_rng(2)
    for _ in range(30):
        places = np.unique(np.concatenate([[0], np.cumsum(rng.integers(1, 9, 12))]))
        prices = rng.integers(0, 5, len(places))
        best = [0] + [10**9] * (len(places) - 1)

        def cost(n: int) -> int:
            return 10**9 if n > 16 else 0 if n & (n - 1) == 0 else 16 - n

        for j in range(1, len(places)):
            best[j] = prices[j] + min(best[i] + cost(places[j] - places[i]) for i in range(j))
        cuts = packing.choose_cuts(places, prices, 16)
        price = dict(zip(places.tolist(), prices.tolist()))
        assert sum(cost(b - a) + price[b] for a, b in zip(cuts, cuts[1:])) == best[-1]


def test_personal_data_spans(spark):
    secret = "0123456789abcdef0123456789abcdef01234567"
    text = f'É a.b@mail.example.com or 10.0.0.1, +1 (212) 555-0100. Pay 4111 1111 1111 1111 now. token = "{secret}" 999.1.1.1'
    found = {r["doc_id"]: r for r in pii.detect_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "No data in 2024.")], "doc_id long, text string")).collect()}
    base = [(s["kind"], text[s["start"]:s["end"]]) for s in found[1]["base"]]
    assert base == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    assert ("secret", secret) in [(s["kind"], text[s["start"]:s["end"]]) for s in found[1]["spans"]]
    assert found[2]["spans"] == found[3]["spans"] == []
    redacted = pii.redact_documents(spark.createDataFrame([(1, text, 7)], "doc_id long, text string, n_chars int")).first()
    assert secret not in redacted["text"] and redacted["n_chars"] == len(redacted["text"])


def test_secrets_numbers_and_what_only_looks_like_them():
    def spans(text: str) -> list[tuple[str, str]]:
        block = pa.RecordBatch.from_arrays([pa.array([text], pa.large_string())], ["text"])
        return [(pii.KINDS[k], text[a:b]) for _, _, found in pii.find_personal_data(block, pii.default_tagger()) for k, a, b in found]

    assert spans('password = "correct horse battery staple"') == [("secret", "correct horse battery staple")]
    assert spans("Please call 020 7946 0958 now.") == [("phone", "020 7946 0958")]
    assert spans('api_key = "sk4f9A7b2C8d1E6f3A9b5C2d8E1f"') == [("secret", "sk4f9A7b2C8d1E6f3A9b5C2d8E1f")]
    for plain in ("ISBN 978-3-16-148410-0 is a book.", "Pay to IBAN DE89 3704 0044 0532 0130 00 please.", 'She asked: "where do we go" and left.',
                  "See commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b for this.", 'The title = "Old Song" stands.'):
        assert spans(plain) == []


def test_plain_sentences_of_one_length_are_decoded_once():
    class Counting(pii.ShapeTagger):
        words = 0

        def decode(self, features, bounds):
            self.words += len(features)
            return super().decode(features, bounds)

    def labels(texts: list[str], tagger: pii.ShapeTagger) -> tuple[list[int], list[int]]:
        """The labels, and those that come from decoding every sentence."""
        data, offsets = utf8(pa.array(texts, pa.large_string()))
        found, first = pii._sentences(data, offsets)
        features = pii._shapes(data, found.starts, found.ends, first, found.hashes)
        every = pii.ShapeTagger.decode(tagger, features, np.append(np.flatnonzero(first), len(first)))
        return pii._labels(data, found, first, tagger).tolist(), every.tolist()

    trained = pii.default_tagger()
    tagger = Counting(trained.weights, trained.moves)
    shared, every = labels(["One two three. Four (five) six!\nThe-end, or not"] * 500, tagger)
    assert shared == every
    assert tagger.words < 20
    # Invented words, put together at random.
    some = ["commit", "md5:", "a1b2", "password", "=", '"green', 'lamp"', "020", "7946", "+1", "(212)", "555-0147", "@home", "x.", "café", "end.", "\n", "and", "so", ""]
    rng = np.random.default_rng(3)
    # Weights for which a plain word is no certain "none" show whether its label reaches all sentences.
    other = pii.ShapeTagger(rng.normal(size=trained.weights.shape).astype(np.float32), rng.normal(size=trained.moves.shape).astype(np.float32))
    texts = [" ".join(rng.choice(some, rng.integers(0, 25))) for _ in range(2000)]
    for tagger in (trained, other):
        shared, every = labels(texts, tagger)
        assert shared == every and any(every)


def test_workers_get_a_trained_tagger(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "Please call 020 7946 0958 now.")], "doc_id long, text string")
    untrained = pii.ShapeTagger(*(np.zeros_like(w) for w in (pii.default_tagger().weights, pii.default_tagger().moves)))
    monkeypatch.setattr(pii, "default_tagger", lambda: untrained)
    found, redacted = pii.detect_personal_data(texts), pii.redact_documents(texts)
    monkeypatch.undo()
    assert found.first()["spans"] == [] and redacted.first()["text"] == "Please call 020 7946 0958 now."


def test_addresses_are_found_between_other_digits():
    text = "1.2.3.4 x10.0.0.1. 300.1.1.1 1.2.3.4.5.6.7.8 12.3.4 0001.2.3.4"
    assert [text[a:b] for kind, a, b in pii.find_patterns(text) if pii.KINDS[kind] == "ip"] == ["1.2.3.4", "10.0.0.1", "1.2.3.4", "5.6.7.8", "0001.2.3.4"]


def test_empty_tables_give_empty_results(documents, spark):
    none = documents.where("false")
    path = os.environ["TOKENIZER_DIR"]
    for result in (tokens.encode_documents(none, f"{path}/word_bpe_49k.json"), licenses.scan_licenses(none), near_text.near_duplicates(none),
                   quality.judge_documents(none), lines.drop_shared_lines(none), scoring.score_documents(none, F.lit(True)),
                   language.identify_languages(none, *language.train_prototypes(none)), packing.pack_documents(none, f"{path}/byte_bpe_50k.json"),
                   pii.detect_personal_data(none), near_vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.count() == 0


def test_clashing_columns_and_repeated_rows(documents):
    for result in (licenses.scan_licenses(documents), near_text.near_duplicates(documents), quality.judge_documents(documents),
                   lines.drop_shared_lines(documents), scoring.score_documents(documents, F.lit(True)), pii.detect_personal_data(documents)):
        assert result.count() == len(ODD)
