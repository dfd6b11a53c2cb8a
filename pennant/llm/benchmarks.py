"""Passages of benchmark items in training documents, found with a suffix automaton.

One automaton holds every run of words of all benchmark items. Documents are
streamed through it, word by word, and it tells at each word how many of the last
words stand in some item. Where these reach a whole window of an item (ten words,
or all words of a shorter item), the document gives part of the item away. Such
spans can be reported, cut out, or lead to the document's removal.

Only stretches whose neighbouring words are neighbours in some item are streamed:
elsewhere no run of two words can match.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant.llm.licences import positions
from pennant.llm.words import FOLDED, Texts, Words, parts
from pennant.session import materialize

WINDOW = 10             # words in a row that give an item away
MODEL_WORDS = 500_000   # item words that one automaton holds (about 100 MB)

SPAN = "struct<word:long,words:long,byte:long,bytes:long>"
OVERLAP = f"struct<n_words:long,n_hit:long,longest:long,spans:array<{SPAN}>,items:array<string>>"


class Automaton:
    """All runs of words of some texts; words are numbers from 0.

    A state stands for runs that end at the same places. Most states have one way
    on, kept in ``word`` and ``to``; further ways are in ``more``.
    """

    def __init__(self) -> None:
        self.word, self.to = array("i", [-1]), array("i", [-1])
        self.more: dict[int, dict[int, int]] = {}
        self.link, self.longest = array("i", [-1]), array("i", [0])

    def step(self, state: int, word: int) -> int:
        """The state that ``word`` leads to, or -1."""
        if self.word[state] == word:
            return self.to[state]
        ways = self.more.get(state)
        return -1 if ways is None else ways.get(word, -1)

    def _lead(self, state: int, word: int, to: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.to[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _new(self, longest: int, link: int = 0, like: int | None = None) -> int:
        state = len(self.to)
        self.word.append(-1 if like is None else self.word[like])
        self.to.append(-1 if like is None else self.to[like])
        if like in self.more:
            self.more[state] = dict(self.more[like])
        self.longest.append(longest)
        self.link.append(link)
        return state

    def _split(self, state: int, before: int, word: int) -> int:
        """Give the shorter runs of ``state`` that follow ``before`` a state of their own."""
        part = self._new(self.longest[before] + 1, self.link[state], state)
        self.link[state] = part
        while before >= 0 and self.step(before, word) == state:
            self._lead(before, word, part)
            before = self.link[before]
        return part

    def add(self, words: list[int]) -> None:
        """Take in all runs of ``words``."""
        last = 0
        for word in words:
            known = self.step(last, word)
            if known >= 0:
                exact = self.longest[known] == self.longest[last] + 1
                last = known if exact else self._split(known, last, word)
                continue
            new, before = self._new(self.longest[last] + 1), last
            while before >= 0 and self.step(before, word) < 0:
                self._lead(before, word, new)
                before = self.link[before]
            if before >= 0:
                known = self.step(before, word)
                exact = self.longest[known] == self.longest[before] + 1
                self.link[new] = known if exact else self._split(known, before, word)
            last = new

    def follow(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest run that ends there."""
        state = length = 0
        for word in words:
            to = self.step(state, word)
            while to < 0 and state:
                state = self.link[state]
                length = self.longest[state]
                to = self.step(state, word)
            state, length = (to, length + 1) if to >= 0 else (0, 0)
            yield state, length


class Benchmark:
    """An automaton over items that knows which states complete a window of which items."""

    def __init__(self, names: list[str | None], column: pa.Array, window: int = WINDOW):
        words = Words(Texts(column), FOLDED)
        self.vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        near = words.texts[1:] == words.texts[:-1]
        self.pairs = np.unique(self._pair(numbers[:-1], numbers[1:])[near])
        self.names, self.automaton = names, Automaton()
        items = [numbers[a:b].tolist() for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
        for item in items:
            self.automaton.add(item)
        # windows by state: their length and the numbers of their items
        self.windows: dict[int, dict[int, set[int]]] = {}
        link, longest = self.automaton.link, self.automaton.longest
        for number, item in enumerate(items):
            size, state = min(window, len(item)), 0
            for place, word in enumerate(item, 1):
                state = self.automaton.step(state, word)
                while longest[link[state]] >= size:
                    state = link[state]
                if place >= size:
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(number)
        self.least = min((len(item) for item in items if item), default=1)
        self.least = min(self.least, window)
        # the nearest state with windows at or above each state
        self.above = np.full(len(longest), -1, np.int32)
        for state in np.argsort(np.frombuffer(longest, np.int32), kind="stable")[1:].tolist():
            self.above[state] = state if state in self.windows else self.above[link[state]]

    def _pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.astype(np.int64) * len(self.vocabulary) + b

    def stretches(self, words: Words) -> Iterator[tuple[int, list[int]]]:
        """First word and word numbers of each stretch that may hold a window."""
        if not len(self.vocabulary):
            return
        number, at = positions(self.vocabulary, words.hashes)
        if not len(at):
            return
        joined = (at[1:] == at[:-1] + 1) & (words.texts[at[1:]] == words.texts[at[:-1]])
        if len(self.pairs):
            pair = self._pair(number[:-1], number[1:])
            joined &= self.pairs[np.searchsorted(self.pairs, pair).clip(max=len(self.pairs) - 1)] == pair
        else:
            joined[:] = False
        edges = np.concatenate([[0], np.flatnonzero(~joined) + 1, [len(at)]])
        long = np.flatnonzero(np.diff(edges) >= self.least)
        for a, b in zip(edges[long].tolist(), edges[long + 1].tolist(), strict=True):
            yield int(at[a]), number[a:b].tolist()

    def hits(self, words: Words) -> Iterator[tuple[int, int, int, set[int]]]:
        """Each place where windows end: first word, end, length of the match and items."""
        for first, numbers in self.stretches(words):
            for end, (state, length) in enumerate(self.automaton.follow(numbers), first + 1):
                items, reach = set(), 0
                state = int(self.above[state])
                while state > 0:
                    for size, own in self.windows[state].items():
                        if size <= length:
                            items |= own
                            reach = max(reach, size)
                    state = int(self.above[self.automaton.link[state]])
                if reach:
                    yield end - reach, end, length, items


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching (start, end) spans joined, in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def load_benchmarks(items: DataFrame, item: str = "item_id", text: str = "text",
                    window: int = WINDOW, most: int = MODEL_WORDS) -> Iterator[Benchmark]:
    """Automata over all items, each of about ``most`` words; a longer item has its own.

    Items without words match nothing and are left out.
    """
    # every word but the last is followed by a byte that is no part of it
    size = F.octet_length(text) / 2 + 1
    rows = items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")) \
        .where(F.col("text").isNotNull())
    total = rows.agg(F.sum(size)).first()[0] or 0
    count = max(1, int(-(-total // most)))
    for number in range(count):
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(count)) == number).toArrow().combine_chunks()
        if own.num_rows:
            yield Benchmark(own["item"].to_pylist(), own["text"].chunk(0), window)


def find_overlaps(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, most: int = MODEL_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` with ``overlap``, what each text shares with the items.

    ``overlap`` holds ``n_words``, ``n_hit`` (words in spans), ``longest`` (words
    of the longest match that completes a window), ``spans`` (first word and
    number of words, first byte and number of bytes in UTF-8) and ``items`` (ids
    as sorted text). Null texts have no words. Items without an id count in spans
    only. A column named ``overlap`` is replaced. Should the items need more than
    one automaton, documents are passed over each in turn.
    """
    empty = F.struct(F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                     F.lit(0).cast("long").alias("longest"), F.array().cast(f"array<{SPAN}>").alias("spans"),
                     F.array().cast("array<string>").alias("items"))
    found = docs.drop("overlap").withColumn("overlap", empty)
    schema = T.StructType([*docs.drop("overlap").schema, T.StructField("overlap", found.schema["overlap"].dataType)])
    context, first = docs.sparkSession.sparkContext, True
    for benchmark in load_benchmarks(items, item, item_text, window, most):
        if not first:       # one automaton at a time is in memory
            found = materialize(found, "overlaps")
        sent, first = context.broadcast(benchmark), False
        found = found.mapInArrow(lambda batches, sent=sent: scan(batches, sent.value, text), schema)
    return found if not first else found.mapInArrow(lambda batches: scan(batches, None, text), schema)


def scan(batches: Iterator[pa.RecordBatch], benchmark: Benchmark | None, text: str) -> Iterator[pa.RecordBatch]:
    """Add the overlaps with one benchmark to those found before."""
    for part, texts in parts(batches, text):
        words = Words(texts, FOLDED)
        column = part.column("overlap")
        met: dict[int, list[tuple[int, int, int, set[int]]]] = {}
        for hit in benchmark.hits(words) if benchmark else ():
            met.setdefault(int(words.texts[hit[0]]), []).append(hit)
        rows = column.to_pylist()
        for doc, row in enumerate(rows):
            row["n_words"] = int(words.counts[doc])
            if doc not in met:
                continue
            hits, low = met[doc], int(words.bounds[doc])
            spans = [(s["word"] + low, s["word"] + s["words"] + low) for s in row["spans"]]
            spans = joined_spans(spans + [(a, b) for a, b, _, _ in hits])
            names = {benchmark.names[k] for _, _, _, own in hits for k in own} - {None}
            row["items"] = sorted({*row["items"], *names})
            row["longest"] = max(row["longest"], *(length for _, _, length, _ in hits))
            row["n_hit"] = sum(b - a for a, b in spans)
            base = int(texts.bounds[doc])
            row["spans"] = [{"word": a - low, "words": b - a, "byte": int(words.starts[a]) - base,
                             "bytes": int(words.ends[b - 1] - words.starts[a])} for a, b in spans]
        columns = [part.column(name) for name in part.schema.names if name != "overlap"]
        names = [name for name in part.schema.names if name != "overlap"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, column.type)], names=[*names, "overlap"])


def remove_overlaps(docs: DataFrame, items: DataFrame, longest: int = WINDOW, coverage: float = 0.5,
                    text: str = "text", **named: str) -> DataFrame:
    """``docs`` without spans of ``longest`` or more words that stand in benchmark items.

    A document of which such spans cover more than ``coverage`` of the words goes
    altogether. Other rows keep their columns, untouched texts exactly.
    """
    found = find_overlaps(docs, items, text, **named)
    schema = T.StructType([*docs.drop("overlap").schema])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = batch.column(text).to_pylist(), []
            for k, row in enumerate(batch.column("overlap").to_pylist()):
                spans = [s for s in row["spans"] if s["words"] >= longest]
                keep.append(sum(s["words"] for s in spans) <= coverage * row["n_words"])
                if spans and keep[-1]:
                    data = texts[k].encode()
                    for s in reversed(spans):
                        data = data[:s["byte"]] + data[s["byte"] + s["bytes"]:]
                    texts[k] = data.decode()
            columns = [pa.array(texts, batch.schema.field(text).type) if name == text else batch.column(name)
                       for name in schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names).filter(pa.array(keep, pa.bool_()))

    return found.mapInArrow(cut, schema)


def overlap_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: its words, those that stand in benchmark items, and which items.

    ``items_sha256`` is the digest of the items' ids, sorted as text and joined by commas.
    """
    found = find_overlaps(docs.select("doc_id", "text"), items).select("doc_id", "overlap.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest")
