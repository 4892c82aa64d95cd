"""Personal data in texts: patterns, and a conditional random field over word shapes.

The patterns find what is written in a standard form. A linear-chain conditional
random field adds what they miss, above all secrets and numbers in other forms.
Its features only depend on the shape of a word and of the one before it. It is
trained on the small table below, and decodes whole batches of sentences at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from storetrace.llm.batches import Words, replace_texts, text_blocks, utf8, words

KINDS = ["email", "ip", "card", "phone", "secret"]

# Invented sentences with the personal data in them marked as [kind|text].
LABELLED = """
Write to [email|ann.lee@post.example.org] before noon.
My address is [email|b_ober@mail.example.net] now.
Send it to [email|info@shop.example.com], please.
Contact: [email|j.doe+news@a.example.io]
The host [ip|10.20.30.40] did not answer.
Ping [ip|192.0.2.17] and [ip|198.51.100.3] again.
He came from [ip|203.0.113.99], it seems.
Card [card|4000123412341234] was declined.
Pay with [card|4000 1234 1234 1234] today.
The number [card|5100-2345-6789-0123] is old.
Call [phone|+1 (212) 555-0147] after six.
Phone [phone|+44 20 7946 0958] or write.
Fax [phone|+49-30-901820] is off.
Reach me at [phone|(212) 555-0199] tonight.
token = [secret|"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"]
The key is [secret|a94a8fe5ccb19ba61c4c0873d391e987982fbbd3] for all.
api_key = [secret|"sk4f9A7b2C8d1E6f3A9b5C2d8E1f"] here
password = [secret|"e3b0c44298fc1c149afbf4c8996fb924"] is set
password = [secret|"green apple table lamp"] was used
Passphrase: [secret|"old river stone bridge"] and no other.
secret = [secret|"openthedoor"]
token: [secret|"thelastmountain"]
Ring [phone|020 7946 0123] after nine.
Dial [phone|030 9018 2045] and wait.
In 2024 we sold 120 units for 3.50 each.
Version 2.0 of 2004 came after 1.9 and 1.10.
Licensed under version 3 of 29 June 2007, see section 7.
See pages 12-18, table 4 and figure 3.1 there.
It took 12,500 steps and 3 days in 1999.
The year 1984 has 366 days, and 24 hours each.
Mail me @home or @work about room 101.
We met on 2023-05-17 at 10:30 for 45 minutes.
The value x = 42 and y = 7 are plain.
No one came and nothing was said about it.
Order 7731 has 3 parts (see 2.4).
A ratio of 16:9 and 1/3 of 1000 rows.
She said: "come home now" and left.
The title = "a song of the sea" is fine.
He asked: "where is the key" and sat down.
Fixed in commit 77de68daecd823babbb58edb1c8e14d7106e83bb last week.
The checksum is sha1 1b6453892473a467d07372d45eb05abc2031647a for this file.
See ISBN 978-0-306-40615-7 for more.
The book has ISBN 978-1-86197-271-2 on it.
Send it to IBAN GB82 1234 5698 7654 3200 please.
My account is DE12 5001 0517 0648 4898 00 there.
"""

# What a secret, or a number that only looks like one, stands behind.
SECRET_NAMES = ["password", "passwd", "passphrase", "pwd", "secret", "token", "key", "api_key", "apikey", "access_key"]
DIGEST_NAMES = ["commit", "revision", "checksum", "md5", "sha1", "sha256", "digest", "hash"]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")  # starting with a plain digit lets the search skip to digits
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # kind, first code point, the one after the last


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_patterns(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers in standard form, by kind and place."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _flags(members: str) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(members.encode())] = True
    return flags


_CLASSES = [_flags("0123456789"), _flags("@"), _flags("."), _flags("+"), _flags("()"), _flags("-"), _flags("=:"), _flags('"'),
            _flags("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"), _flags(",;/%$#")]
# Without one of these, or the name of a digest, a word has the features of any plain word and gives the next one none.
_TELLING = _flags('0123456789@+=:"')


@lru_cache
def _name_hashes(signs: tuple[str, ...], *names: str) -> np.ndarray:
    texts = [form + sign for n in names for form in (n, n.capitalize(), n.upper()) for sign in signs]
    return words(*utf8(pa.array(texts, pa.large_string()))).hashes


def _behind(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word what holds for the one before it in its sentence."""
    return np.concatenate([np.zeros(1, bool), flags[:-1]]) & ~first


def _quoted_secrets(hashes: np.ndarray, quotes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words in quotation marks that open behind the name of a secret and a colon or an equals sign."""
    named = np.isin(hashes, _name_hashes(("",), *SECRET_NAMES))
    sign = np.isin(hashes, _name_hashes(("",), "=", ":"))
    opened = _behind(np.isin(hashes, _name_hashes(("=", ":"), *SECRET_NAMES)) | (sign & _behind(named, first)), first) & (quotes > 0)
    before = np.cumsum(quotes) - quotes
    at = np.arange(len(first))
    start = np.maximum.accumulate(np.where(opened, at, 0))
    same_sentence = np.maximum.accumulate(np.where(first, at, 0)) <= start
    return opened | (opened[start] & same_sentence & ((before - before[start]) == 1)) if len(first) else opened


def _digest_names(hashes: np.ndarray) -> np.ndarray:
    return np.isin(hashes, _name_hashes(("", ":"), *DIGEST_NAMES))


def _shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Features of each word; ``first`` marks those that begin a sentence."""
    def count(members: np.ndarray) -> np.ndarray:
        places = np.flatnonzero(members[data])
        return np.searchsorted(places, ends) - np.searchsorted(places, starts)

    digits, at, dots, plus, round_, dash, equals, quotes, letters, others = map(count, _CLASSES)
    zero = (data[starts] == 48) & (digits > 2) & (letters == 0)
    own = [digits == 0, (digits > 0) & (digits < 5), (digits > 4) & (digits < 13), digits > 13, (at > 0) & (dots > 0), (at > 0) & (dots == 0),
           (dots > 2) & (letters == 0) & (digits > 3), plus > 0, (round_ > 0) & (digits == 3), (dash > 0) & (digits > 4), quotes > 1,
           (digits > 4) & (letters > 4) & (ends - starts > 20) & (at == 0), (others > 0) & (digits > 0), (digits == 4) & (letters == 0),
           _quoted_secrets(hashes, quotes, first), zero]
    after = [equals > 0, plus > 0, (digits > 0) & (letters == 0), (digits == 4) & (letters == 0), (round_ > 0) & (digits == 3), zero,
             (letters == 2) & (digits == 2), _digest_names(hashes)]
    return np.stack([*own, *(_behind(a, first) for a in after), np.ones(len(starts), bool)], axis=1).astype(np.float32)


class ShapeTagger:
    """Linear-chain conditional random field; label 0 is none, label k + 1 is KINDS[k]."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    @classmethod
    def train(cls, sentences: list[tuple[np.ndarray, np.ndarray]], steps: int = 300, rate: float = 0.1, decay: float = 0.002) -> ShapeTagger:
        """Fit (features, labels) of sentences by gradient ascent on their likelihood."""
        n = len(KINDS) + 1
        w, t = np.zeros((sentences[0][0].shape[1], n)), np.zeros((n, n))
        seen_w, seen_t = np.full_like(w, 1e-8), np.full_like(t, 1e-8)
        for _ in range(steps):
            gw, gt = -decay * w, -decay * t
            for x, y in sentences:
                score = x @ w
                alpha, beta = np.zeros_like(score), np.zeros_like(score)
                alpha[0] = score[0]
                for k in range(1, len(y)):
                    alpha[k] = score[k] + np.logaddexp.reduce(alpha[k - 1][:, None] + t, axis=0)
                for k in range(len(y) - 2, -1, -1):
                    beta[k] = np.logaddexp.reduce(t + score[k + 1] + beta[k + 1], axis=1)
                total = np.logaddexp.reduce(alpha[-1])
                gw += x.T @ (np.eye(n)[y] - np.exp(alpha + beta - total))
                for k in range(1, len(y)):
                    gt[y[k - 1], y[k]] += 1
                    gt -= np.exp(alpha[k - 1][:, None] + t + score[k] + beta[k] - total)
            seen_w += gw**2
            seen_t += gt**2
            w += rate * 5 * gw / np.sqrt(seen_w)
            t += rate * 5 * gt / np.sqrt(seen_t)
        return cls(w.astype(np.float32), t.astype(np.float32))

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Best labels of all words, by Viterbi over all sentences of the batch at once."""
        scores = features @ self.weights
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = bounds[:-1][order], lengths[order]
        labels = np.zeros(len(features), np.int64)
        if not len(lengths) or not lengths[0]:
            return labels
        active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")  # sentences with a k-th word
        best, back = scores[starts[:active[0]]], []
        final = np.zeros(len(lengths), np.int64)
        for k in range(1, lengths[0] + 1):
            now = active[k] if k < lengths[0] else 0
            final[now:len(best)] = best[now:].argmax(axis=1)
            if now:
                paths = best[:now, :, None] + self.moves
                back.append(paths.argmax(axis=1))
                best = paths.max(axis=1) + scores[starts[:now] + k]
        for k in range(lengths[0] - 1, -1, -1):
            own = active[k]
            labels[starts[:own] + k] = final[:own]
            if k:
                final[:own] = back[k - 1][np.arange(own), final[:own]]
        return labels


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of the texts, and whether each begins a sentence."""
    found = words(data, offsets)
    feeds = np.concatenate([[0], np.cumsum(data == 10)])
    first = np.ones(len(found.starts), bool)
    if len(first):
        closing = _flags(".!?")[data[found.ends[:-1] - 1]]
        first[1:] = closing | (feeds[found.starts[1:]] > feeds[found.ends[:-1]])
        first[found.bounds[:-1][np.diff(found.bounds) > 0]] = True
    return found, first


@lru_cache(maxsize=1)
def default_tagger() -> ShapeTagger:
    """The tagger trained on LABELLED. That takes seconds, so jobs train it before they start and send it to the workers."""
    examples = []
    for line in LABELLED.strip().split("\n"):
        parts = re.split(r"\[(\w+)\|(.*?)\]", line)
        text, marks = "", []
        for k, part in enumerate(parts):
            if k % 3 == 2:
                marks.append((len(text), len(text) + len(part), KINDS.index(parts[k - 1]) + 1))
            if k % 3 != 1:
                text += part
        data = np.frombuffer(text.encode(), np.uint8)
        found, first = _sentences(data, np.array([0, len(data)]))
        labels = np.zeros(len(first), np.int64)
        for a, b, kind in marks:
            labels[(found.starts < b) & (found.ends > a)] = kind
        features = _shapes(data, found.starts, found.ends, first, found.hashes)
        cuts = [*np.flatnonzero(first), len(first)]
        examples += [(features[a:b], labels[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    return ShapeTagger.train(examples)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each start the numbers from it on, as many as its length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])


def _labels(data: np.ndarray, found: Words, first: np.ndarray, tagger: ShapeTagger) -> np.ndarray:
    """The tagger's label of each word.

    Sentences of plain words only differ in their length for the tagger, so one of each length is decoded for all.
    """
    heads = np.flatnonzero(first)
    lengths = np.diff(heads, append=len(first))
    telling = np.zeros(len(heads), bool)
    telling[np.searchsorted(found.starts[heads], np.flatnonzero(_TELLING[data]), side="right") - 1] = True
    telling[np.searchsorted(heads, np.flatnonzero(_digest_names(found.hashes)), side="right") - 1] = True
    _, chosen, like = np.unique(np.where(telling, np.arange(len(heads)), -lengths), return_index=True, return_inverse=True)
    rows = _ranges(heads[chosen], lengths[chosen])
    bounds = np.concatenate([[0], np.cumsum(lengths[chosen])])
    labels = tagger.decode(_shapes(data, found.starts[rows], found.ends[rows], first[rows], found.hashes[rows]), bounds)
    return labels[_ranges(bounds[like], lengths)]


def _tagged(data: np.ndarray, offsets: np.ndarray, tagger: ShapeTagger) -> dict[int, list[Span]]:
    """Spans that the tagger finds, by number of the text, in bytes from its start."""
    found, first = _sentences(data, offsets)
    starts, ends, bounds = found.starts, found.ends, found.bounds
    if not len(starts):
        return {}
    labels = _labels(data, found, first, tagger)
    joined = (labels[1:] == labels[:-1]) & ~first[1:]
    heads = np.flatnonzero((labels > 0) & ~np.concatenate([[False], joined]))
    tails = np.flatnonzero((labels > 0) & ~np.concatenate([joined, [False]]))
    spans: dict[int, list[Span]] = {}
    for text, a, b, kind in zip(np.searchsorted(bounds, heads, side="right") - 1, starts[heads], ends[tails], labels[heads]):
        spans.setdefault(int(text), []).append((int(kind) - 1, int(a - offsets[text]), int(b - offsets[text])))
    return spans


_EDGE = " \t\n\x0b\x0c\r\"'.,;:!?()[]{}<>=*#$%&|"


def find_personal_data(block: pa.RecordBatch, tagger: ShapeTagger) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """For each text of the block: the text, the spans of the patterns, and all spans."""
    data, offsets = utf8(block.column("text"))
    tagged = _tagged(data, offsets, tagger)
    for k, text in enumerate(block.column("text").to_pylist()):
        base = find_patterns(text)
        spans = list(base)
        if k in tagged:
            raw = text.encode()
            starts, ends = (np.array([s[i] for s in sorted(base, key=lambda s: s[1])], np.int64) for i in (1, 2))
            reached = np.concatenate([[0], np.maximum.accumulate(ends)])
            for kind, a, b in tagged[k]:
                start = len(raw[:a].decode())
                found = raw[a:b].decode()
                start += len(found) - len(found.lstrip(_EDGE.replace("(", "") if kind == 3 else _EDGE))
                end = start + len(found.strip(_EDGE.replace("(", "") if kind == 3 else _EDGE))
                if start < end and reached[np.searchsorted(starts, end)] <= start:
                    spans.append((kind, start, end))
        yield text, base, sorted(spans)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _named(spans: list[Span]) -> list[dict]:
    return [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans]


def detect_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every text.

    ``documents`` needs doc_id (integer) and text; other columns are ignored.
    Returns one row per input row: doc_id, base (what the patterns find) and spans
    (that and what the tagger adds elsewhere), both arrays of kind, start and end
    in code points, by kind as in KINDS and then by start. Null and empty texts
    have none. Patterns of one kind do not overlap; those of different kinds may.
    """
    tagger = default_tagger()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = [(_named(base), _named(spans)) for _, base, spans in find_personal_data(block, tagger)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array([f[0] for f in found], _SPANS), pa.array([f[1] for f in found], _SPANS)],
                                             ["doc_id", "base", "spans"])

    kind = "array<struct<kind: string, start: bigint, end: bigint>>"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id bigint, base {kind}, spans {kind}")


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, with the personal data in their text redacted."""
    tagger = default_tagger()
    return replace_texts(documents, lambda block: [redact(t, spans) for t, _, spans in find_personal_data(block, tagger)])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digests of the personal data in the table documents."""
    found = detect_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    joined = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    return found.select("doc_id", *(F.expr(f"cast(size(filter(base, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS[:4]),
                        F.sha2(F.expr(joined.format("base")).cast("binary"), 256).alias("base_sha256"),
                        F.expr(joined.format("spans")).alias("spans"))
