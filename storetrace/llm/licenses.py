"""Licence notices in documents, found through a positional index of rare words.

Every notice has key phrases that must stand in a text word for word, its version
among them. Of the first key phrase's words, the two rarest are indexed with their places. A document is searched for these rare words only; two of them at the right distance
from each other fix where the notice would stand, and only there is it verified.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from storetrace.llm.batches import text_blocks, utf8

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Usual notices of further licences and wordings, with the phrases that must be there.
NOTICES = [
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0", "mozilla public license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "obtaining a copy of this software"),
    ("ofl", "permission is hereby granted free of charge to any person obtaining a copy of the font software",
     "obtaining a copy of the font software"),
    ("unicode", "permission is hereby granted free of charge to any person obtaining a copy of the unicode data files",
     "obtaining a copy of the unicode data files"),
    ("unicode", "permission is hereby granted free of charge to any person obtaining a copy of data files",
     "obtaining a copy of data files"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies",
     "with or without fee is hereby granted provided that the above copyright notice"),
    ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
             "the software is provided as is", "with or without fee is hereby granted the software is provided as is"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    ("cc0", "cc0 1 0 universal", "cc0 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]
GNU = [("gpl-2", "general", "2"), ("gpl-3", "general", "3"), ("lgpl-2", "library general", "2"),
       ("lgpl-2.1", "lesser general", "2 1"), ("lgpl-3", "lesser general", "3"), ("agpl-3", "affero general", "3")]
NOTICES += [(label, f"licensed under the gnu {name} public license {v}{version}", f"gnu {name} public license {v}{version}")
            for label, name, version in GNU for v in ("version ", "v", "v ")]
# File headers, for a version or later ones ("either version") and for one version only.
NOTICES += [
    (label, f"under the terms of the gnu {name} public license as published by the free software foundation {either}version {version}",
     f"gnu {name} public license as published by the free software foundation", f"{either}version {version}")
    for label, name, version in GNU for either in ("either ", "")
]
# Names that stand for a licence wherever they are written.
NAMES = {
    "sil open font license": "ofl", "boost software license": "boost", "gnu free documentation license": "gfdl",
    "eclipse public license v 1 0": "epl-1", "eclipse public license v1 0": "epl-1", "eclipse public license 1 0": "epl-1",
    "eclipse public license v 2 0": "epl-2", "eclipse public license v2 0": "epl-2", "eclipse public license 2 0": "epl-2",
    "cc by 3 0": "cc-by", "cc by 4 0": "cc-by", "cc by license": "cc-by", "cc by licence": "cc-by",
    "creative commons attribution 3 0": "cc-by", "creative commons attribution 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa", "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc", "creative commons attribution non commercial": "cc-by-nc",
}
NAMES |= {f"{label.split('-')[0]}{v}{version}": label for label, _, version in GNU for v in ("v", " v", " version ")}
# Identifiers after "SPDX-License-Identifier:".
IDENTIFIERS = {
    "0BSD": "0bsd", "AGPL-3.0": "agpl-3", "Apache-2.0": "apache-2", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "BSL-1.0": "boost",
    "CC-BY-3.0": "cc-by", "CC-BY-4.0": "cc-by", "CC-BY-NC": "cc-by-nc", "CC-BY-ND": "cc-by-nd", "CC-BY-SA": "cc-by-sa", "CC0-1.0": "cc0",
    "EPL-1.0": "epl-1", "EPL-2.0": "epl-2", "GFDL": "gfdl", "GPL-2.0": "gpl-2", "GPL-3.0": "gpl-3", "ISC": "isc", "LGPL-2.0": "lgpl-2",
    "LGPL-2.1": "lgpl-2.1", "LGPL-3.0": "lgpl-3", "MIT": "mit", "MIT-0": "mit-0", "MPL-2.0": "mpl-2", "OFL-1.1": "ofl",
    "Unicode-3.0": "unicode", "Unlicense": "unlicense",
}
NAMES |= {"spdx license identifier " + re.sub("[-.]", " ", name.lower()): label for name, label in IDENTIFIERS.items()}
NOTICES += [(label, name, name) for name, label in NAMES.items()]
LEAST_SHARE = 0.6  # of a notice's words that must stand in their places

# ASCII letters and digits and all other characters beyond ASCII make words; A-Z become a-z.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


class Notice(NamedTuple):
    label: str
    words: list[bytes]
    keys: list[tuple[int, list[bytes]]]  # key phrases with their places in the notice
    rare: list[tuple[bytes, int]]  # two rare words of the first key phrase, with their places in the notice
    is_phrase: bool


def build_index() -> dict[bytes, list[Notice]]:
    """Notices by the rarest word of their key phrase."""
    texts = [(label, phrase, [phrase], True) for phrase, label in PHRASES.items()]
    texts += [(label, text, keys, False) for label, text, *keys in NOTICES]
    holding = Counter(w for _, text, _, _ in texts for w in set(text.encode().split()))
    index: dict[bytes, list[Notice]] = defaultdict(list)
    for label, text, phrases, is_phrase in texts:
        words, keys = text.encode().split(), []
        for key in (p.encode().split() for p in phrases):
            keys.append((next(k for k in range(len(words)) if words[k:k + len(key)] == key), key))
        start, key_words = keys[0]
        # Short words and numbers are frequent in texts, however few notices hold them.
        ranked = sorted((-math.log(len(texts) / holding[w]) * len(w), k) for k, w in enumerate(key_words))
        rare = [(key_words[k], start + k) for _, k in (ranked[0], ranked[min(1, len(ranked) - 1)])]
        index[rare[0][0]].append(Notice(label, words, keys, rare, is_phrase))
    return dict(index)


def find_notices(words: list[bytes], index: dict[bytes, list[Notice]]) -> list[tuple[int, Notice, float]]:
    """(first word of the key phrase, notice, share of its words found) for every place of a notice.

    Of several notices whose key phrases start at one word, the longest stays; PHRASES always do.
    """
    if index.keys().isdisjoint(words):
        return []
    wanted = {w for notices in index.values() for n in notices for w, _ in n.rare}
    places: dict[bytes, list[int]] = defaultdict(list)
    for k, word in enumerate(words):
        if word in wanted:
            places[word].append(k)
    found = []
    for rarest in index.keys() & places.keys():
        for notice in index[rarest]:
            (first, i), (second, j) = notice.rare
            for at in {p - i for p in places[first]} & {p - j for p in places[second]}:
                start = at + notice.keys[0][0]
                if start >= 0 and all(words[at + k:at + k + len(key)] == key for k, key in notice.keys):
                    same = sum(0 <= at + k < len(words) and words[at + k] == w for k, w in enumerate(notice.words))
                    if same >= LEAST_SHARE * len(notice.words):
                        found.append((start, notice, same / len(notice.words)))
    longest: dict[int, int] = defaultdict(int)
    for start, notice, _ in found:
        longest[start] = max(longest[start], len(notice.words))
    return [f for f in found if f[1].is_phrase or len(f[1].words) == longest[f[0]]]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = build_index()
    for block in text_blocks(batches):
        data, offsets = utf8(block.column("text"))
        whole, rows = data.tobytes().translate(_WORDS), []
        for a, b in zip(offsets[:-1], offsets[1:]):
            words = whole[a:b].split()
            found = find_notices(words, index)
            base = [(start, n.label) for start, n, _ in found if n.is_phrase]
            starts = [start for start, _ in base]
            rows.append((len(words), len(base), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in base})), ",".join(sorted({n.label for _, n, _ in found})),
                         max((share for _, _, share in found), default=0.0)))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                         ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence labels of every text.

    ``documents`` needs doc_id (integer) and text; other columns are ignored.
    Returns one row per input row: doc_id, n_words, n_base (places of PHRASES),
    first_word and last_word (the first and last start of one, in words from 0;
    else null), base_labels (of PHRASES), labels (of NOTICES too; both distinct,
    sorted, joined by commas) and score (the largest share of a notice's words
    that was found, 0 without one). Null, empty and wordless texts have none.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
               "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of the table documents."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
