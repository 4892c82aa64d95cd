"""Byte-pair encoding of whole corpora through a trie of their distinct words.

BPE has a prefix property: without its last token, the encoding of a text is the
encoding of the shorter text. One token for each prefix, its last, therefore
states the whole encoding. Words that begin alike share trie nodes, and the last
token of a node is found once for all of them.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from storetrace.llm.batches import text_blocks

END = "</w>"  # marks the last character of a word in the vocabulary
REMEMBERED = 600_000  # pieces of text, words and token pairs that a worker remembers, of each so many
LONG_WORD = 64  # letters; the states of all prefixes of longer words are found in order

# What white space in a text is to the tokenizer. str.split() also takes \x1c to \x1f.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE = re.compile(f"[{_SPACES}]+")
_EXTRA = re.compile("[\x1c-\x1f]")
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")  # the same for ASCII without white space
_NORMAL = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
_SPLIT = pre_tokenizers.Split(Regex(_PATTERN), "removed", invert=True)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordEncoder:
    """Encodes words with the vocabulary and merges of a tokenizer file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = {t: (str(i), t) for t, i in self.special.items()}
        self.names = {i: token for token, i in {**self.vocabulary, **self.special}.items()}
        self.longest = max(map(len, self.vocabulary))
        self.letters = str.maketrans({chr(b): letter for b, letter in byte_letters().items()})
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pairs: dict[tuple[str | None, str], bool] = {}
        self.pieces: dict[str, tuple[str, str]] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Plain BPE: merge the neighbours of lowest rank, leftmost first, until none merge."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def follows(self, before: str | None, token: str) -> bool:
        """Whether BPE leaves ``before`` and ``token`` as they are, side by side."""
        if (before, token) in self.ranks:
            self.pairs[before, token] = False
            return False
        text, end = (token[:-len(END)], END) if token.endswith(END) and token != END else (token, "")
        known = self.merge([*(before or ""), *text[:-1], text[-1] + end]) == ([before, token] if before else [token])
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[before, token] = known
        return known

    def last_token(self, word: str, length: int, last: list[str | None], end: str = "") -> str:
        """The last token of the first ``length`` letters of the word.

        ``last`` holds what is known of its shorter prefixes, and takes what is found here.
        """
        vocabulary, pairs = self.vocabulary, self.pairs
        for start in range(max(0, length - self.longest), length):
            token = word[start:length] + end
            if token in vocabulary:
                before = last[start] or (self.last_token(word, start, last) if start else None)
                fits = pairs.get((before, token))
                if fits or fits is None and self.follows(before, token):
                    if not end:
                        last[length] = token
                    return token
        raise ValueError(f"the vocabulary lacks a token for the end of {word[:length]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, list[str]]:
        """Tokens of distinct words (in byte letters), by one depth-first walk over their trie.

        The walk keeps the last token of each prefix on its path. Words below a node
        use and add to the same states, and only those that some word asks for are found.
        """
        trie: dict = {}
        for word in words:
            node = trie
            for letter in word[:-1]:
                child = node.get(letter)
                if child is None:
                    child = node[letter] = {}
                node = child
            node[word[-1] + END] = word  # a leaf: its symbol differs from that of the same letter inside
        found: dict[str, list[str]] = {}
        last: list[str | None] = []
        stack = [(trie, 0)]
        while stack:
            node, depth = stack.pop()
            del last[depth:]
            last.append(None)
            for symbol, child in node.items():
                if type(child) is dict:
                    stack.append((child, depth + 1))
                    continue
                for length in range(1, depth + 1 if depth > LONG_WORD else 0):  # so that last_token() seldom calls itself
                    if last[length] is None:
                        self.last_token(child, length, last)
                at = depth + 1
                tokens = [self.last_token(child, at, last, END)]
                at -= len(tokens[0]) - len(END)
                while at:
                    tokens.append(last[at])
                    at -= len(last[at])
                tokens.reverse()
                found[child] = tokens
        return found

    def words_of(self, piece: str) -> list[str]:
        """A piece of text without white space as words in byte letters; special tokens stay whole."""
        if piece.isascii():
            plain = piece.lower()
            words = [plain] if plain.isalpha() else _WORD.findall(plain)
        else:  # the tokenizers library has Unicode tables of its own
            plain = _NORMAL.normalize_str(piece)
            words = [w for w, _ in _SPLIT.pre_tokenize_str(plain)]
        return words if plain.isascii() and plain.isprintable() else [w.encode().decode("latin-1").translate(self.letters) for w in words]

    def parts_of(self, piece: str) -> list[str]:
        if self.cut is None or "<" not in piece:
            return self.words_of(piece)
        parts = [p for p in self.cut.split(piece) if p]
        return [w for p in parts for w in ([p] if p in self.special else self.words_of(p))]

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not remembered: ids and token names, each joined by spaces."""
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        if len(self.words) > REMEMBERED:
            self.words = {t: (str(i), t) for t, i in self.special.items()}
        parts = {p: self.parts_of(p) for p in pieces.difference(self.pieces)}
        words = self.words
        for word, tokens in self.encode_words({w for own in parts.values() for w in own if w not in words}).items():
            ids = [self.vocabulary[t] for t in tokens]
            words[word] = " ".join(map(str, ids)), self.decode(ids)
        for piece, own in parts.items():
            if len(own) == 1:
                self.pieces[piece] = words[own[0]]
            else:
                known = [words[w] for w in own]
                self.pieces[piece] = " ".join([ids for ids, _ in known]), " ".join([names for _, names in known])

    def decode(self, ids: Iterable[int]) -> str:
        """Token names joined by spaces: what a tokenizer file without a decoder gives back."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def split_pieces(text: str) -> list[str]:
    """The text between white space; no token reaches over it."""
    return [p for p in _SPACE.split(text) if p] if _EXTRA.search(text) else text.split()


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every text with a word-end BPE tokenizer file.

    ``documents`` needs doc_id (integer) and text; other columns are ignored.
    ``tokenizer_file`` is a path that every worker can open. Returns one row per
    input row: doc_id, n_tokens, token_ids (decimal, joined by one space) and
    decoded. Null, empty and blank texts have no tokens and two empty strings.
    Special tokens written out in a text are encoded as such.

    There is no shuffle: each task walks a trie of the new words of a few
    megabytes of text, and remembers a bounded number of encoded pieces.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for block in text_blocks(batches):
            texts = [split_pieces(t) for t in block.column("text").to_pylist()]
            gc.disable()  # a trie makes millions of small objects and no cycles
            try:
                encoder.learn(set().union(*texts))
            finally:
                gc.enable()
            ids, names = [], []
            for pieces in texts:
                known = [encoder.pieces[p] for p in pieces]
                ids.append(" ".join([i for i, _ in known]))
                names.append(" ".join([n for _, n in known]))
            counts = [i.count(" ") + 1 if i else 0 for i in ids]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids), pa.array(names)],
                                             ["doc_id", "n_tokens", "token_ids", "decoded"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                            ).mapInArrow(run, "doc_id long, n_tokens long, token_ids string, decoded string")


def encoded_digests(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text for the table documents.

    The tokenizer file defaults to word_bpe_49k.json in the folder TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return encoded.select("doc_id", "n_tokens", F.sha2(F.col("token_ids").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
