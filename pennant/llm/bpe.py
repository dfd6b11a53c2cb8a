"""Byte-pair encoding and decoding of whole texts with a published byte-level vocabulary.

The encoding of a word is found by dynamic programming over its prefixes. Every
prefix has exactly one last token: among the vocabulary entries that end there
(found with a suffix automaton), the one that is compatible with the last token
of the shorter prefix before it. Following those tokens back from the end of
the word gives the ids that repeated merging would give, in time that grows
with the length of the word and not with its square.

Two tokens are compatible when merging their joined bytes never crosses their
border. Only the pieces along the border can merge across it, so the test
compares the ranks of those merges with the ranks at which either piece is
taken up into its own token.
"""

from __future__ import annotations

import gc
import json
from array import array
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant.llm.words import parts

# How the vocabulary's pre-tokenizer splits a text.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                r"|\s+(?!\S)|\s+")
# Encoded words and pair tests that a task keeps; both start anew when full.
CACHE_ENTRIES = 400_000
NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """A byte-level BPE vocabulary file (tokenizers JSON) as an encoder and decoder."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {i: bytes(letters[c] for c in word) for word, i in vocab.items()
                      if word not in self.special}
        self.bytes |= {i: word.encode() for word, i in self.special.items()}
        self.rank: dict[int, int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            left, right, both = vocab[left], vocab[right], vocab[left + right]
            self.rank[left << 32 | right] = rank
            self.made.setdefault(both, (left, right, rank))
        self.automaton = ahocorasick.Automaton()
        whole: dict[int, bool] = {}
        for i in sorted(self.bytes, key=lambda i: self.made.get(i, (0, 0, -1))[2]):
            if i in self.special.values():
                continue
            if i in self.made:  # merging its own bytes must give this token
                a, b, rank = self.made[i]
                whole[i] = whole[a] and whole[b] and self._apart(a, b, rank)
            else:
                whole[i] = True
            if whole[i]:
                self.automaton.add_word(self.bytes[i].decode("latin-1"), (i, len(self.bytes[i])))
        self.automaton.make_automaton()
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.marks = regex.compile(f"({names})") if names else None
        self.pattern = regex.compile(WORD_PATTERN)
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def _border(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces of a token at one border, each with the rank that takes it up."""
        out = [(token, NEVER)]
        while token in self.made:
            rank, token = self.made[token][2], self.made[token][side]
            out.append((token, rank))
        return out

    def _apart(self, a: int, b: int, before: int = NEVER) -> bool:
        """No merge crosses from ``a`` into ``b`` ahead of rank ``before``."""
        # borders are found when needed: those of all tokens would be most of the encoder's memory
        ranks, borders = self.rank, self._border(b, 0)
        for x, x_until in self._border(a, 1):
            x <<= 32
            for y, y_until in borders:
                # of two equal merges the left one comes first
                if (x | y) in ranks and (r := ranks[x | y]) < before and r < x_until \
                        and r <= y_until:
                    return False
        return True

    def encode_word(self, word: str) -> bytes:
        """The ids of one pre-token as little-endian 32-bit integers."""
        raw = word if word.isascii() else word.encode().decode("latin-1")
        last, pairs = [-1] * len(raw), self.pairs
        for end, (token, size) in self.automaton.iter(raw):
            if last[end] >= 0:
                continue
            if size <= end:
                key = last[end - size] << 32 | token
                fits = pairs.get(key)
                if fits is None:
                    if len(pairs) >= CACHE_ENTRIES:
                        pairs.clear()
                    fits = pairs[key] = self._apart(last[end - size], token)
                if not fits:
                    continue
            last[end] = token
        ids, end = array("i"), len(raw) - 1
        while end >= 0:
            ids.append(last[end])
            end -= len(self.bytes[last[end]])
        ids.reverse()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; strings of special tokens become those tokens."""
        if self.marks and any(name in text for name in self.special):
            return b"".join(np.array([self.special[p]], "<i4").tobytes() if p in self.special
                            else self._plain(p) for p in self.marks.split(text) if p)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        words, out = self.words, []
        for word in self.pattern.findall(text):
            ids = words.get(word)
            if ids is None:
                if len(words) >= CACHE_ENTRIES:
                    words.clear()
                ids = self.encode_word(word)
                if len(word) < 64:
                    words[word] = ids
            out.append(ids)
        return b"".join(out)

    def forget(self) -> None:
        """Drop the words met so far: the Python worker lives on, and later jobs need its memory."""
        self.words.clear()
        self.pairs.clear()

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")


@cache
def load_encoder(path: str) -> Encoder:
    """One encoder per vocabulary file and Python worker."""
    encoder = Encoder(path)
    gc.freeze()  # the tables stay; scanning them again and again would cost half the run
    return encoder


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``token_ids`` and ``decoded`` in place of the text.

    ``vocabulary`` is the path of a tokenizers JSON file that every executor
    can read. Texts are encoded whole; null and empty texts have no ids and
    decode to an empty text. Existing columns named ``token_ids`` or
    ``decoded`` are replaced. There is no shuffle: rows stay where they are read.
    """
    others = [f for f in docs.schema if f.name not in (text, "token_ids", "decoded")]
    schema = T.StructType([*others, T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("decoded", T.StringType())])
    names = [f.name for f in others]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for part, _ in parts(batches, text):
            found = [encoder.encode(t) if t else b"" for t in part.column(text).to_pylist()]
            ids = np.frombuffer(b"".join(found), "<i4")
            ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
            decoded = [encoder.decode(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(n) for n in names),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                 pa.array(decoded, pa.string())],
                names=[*names, "token_ids", "decoded"])
        encoder.forget()

    return docs.select(*names, text).mapInArrow(encode, schema)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of its decoded text."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_texts(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
