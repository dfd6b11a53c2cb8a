"""Language spans of mixed-language texts, by scores of words and a Viterbi path.

Each word is scored for every learned language by its runs of four bytes. The
scripts of its letters narrow the candidates: a language that is hardly ever
written in a word's script cannot claim it. The best path through a text then
labels every word, where a change of language costs a penalty, so that single
foreign-looking words do not break up a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.llm.sampling import sample_per_class
from pennant.llm.words import FOLDED, Texts, Words, parts

TRAIN_TEXTS = 4000      # texts per language that the scores are learned from
BUCKETS = 1 << 16
SWITCH = 8.0            # cost of a change of language, in nats
SCRIPT_SHARE = 0.01     # least share of a language's words in a script it may claim
BLOCK_WORDS = 1 << 21   # words whose best paths are found together
UNKNOWN = "und"
# First and last code point of the letters of each script.
SCRIPTS = (
    (0x0041, 0x024F), (0x0370, 0x03FF), (0x0400, 0x052F), (0x0530, 0x058F), (0x0590, 0x05FF),
    (0x0600, 0x077F), (0x0900, 0x097F), (0x0980, 0x09FF), (0x0B80, 0x0BFF), (0x0E00, 0x0E7F),
    (0x10A0, 0x10FF), (0x3040, 0x30FF), (0x4E00, 0x9FFF), (0xAC00, 0xD7AF),
)
LETTERS = FOLDED.copy()
LETTERS[0x30:0x3A] = 0


def _script_table() -> np.ndarray:
    """Script number by the first two bytes of a character, 0 where there is none."""
    table = np.zeros(1 << 16, np.uint8)
    for number, (first, last) in enumerate(SCRIPTS, 1):
        for point in range(max(first, 0x80) & ~63, last + 1, 64):
            head = chr(point).encode()
            table[head[0] << 8 | head[1]] = number
            if len(head) == 2:
                table[(head[0] << 8) + 0x80:(head[0] << 8) + 0xC0] = number
    table[0x41 << 8:0x7B << 8] = 1
    return table


SCRIPT_OF = _script_table()


def word_features(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of letters, their four-byte runs, the first run of each word and its script."""
    words = Words(texts, LETTERS)
    if not len(words):
        return words, np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint8)
    lengths = words.ends - words.starts
    first = np.cumsum(lengths) - lengths
    inside = LETTERS[texts.data] != 0
    code = np.zeros(int(lengths.sum()) + 3, np.uint32)
    code[:-3] = LETTERS[texts.data[inside]]
    last = np.repeat(first + lengths, lengths)
    at = np.arange(len(last))
    run = code[:-3].copy()
    for k in (1, 2, 3):
        run = (run << np.uint32(8)) | np.where(at + k < last, code[k:len(code) - 3 + k], 0).astype(np.uint32)
    grams = (run * np.uint32(0x9E3779B1)) >> np.uint32(16)
    pair = np.zeros(len(texts.data), np.int64)
    pair[:] = texts.data.astype(np.int64) << 8
    pair[:-1] += texts.data[1:]
    scripts = np.maximum.reduceat(SCRIPT_OF[pair[inside]], first)
    return words, grams.astype(np.int64), first, scripts


class Model(NamedTuple):
    """Scores of four-byte runs by language, and the scripts of each language."""

    languages: list[str]
    scores: np.ndarray      # BUCKETS x languages, float32
    allowed: np.ndarray     # scripts x languages, 0 or a large negative score

    def score_words(self, texts: Texts) -> tuple[Words, np.ndarray]:
        words, grams, first, scripts = word_features(texts)
        if not len(words):
            return words, np.empty((0, len(self.languages)), np.float32)
        return words, np.add.reduceat(self.scores[grams], first) + self.allowed[scripts]


def train(texts: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id",
          per_language: int = TRAIN_TEXTS) -> Model:
    """Learn from about ``per_language`` whole texts of each language, counted by the executors."""
    sample = sample_per_class(texts.select(key, lang, text), lang, key, per_language)
    languages = sorted(r[0] for r in texts.where(F.col(lang).isNotNull()).select(lang).distinct().collect())
    width = BUCKETS + len(SCRIPTS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * width, np.int64)
        number = {name: i for i, name in enumerate(languages)}
        for part, own in parts(batches, text):
            words, grams, first, scripts = word_features(own)
            if len(words):
                base = np.array([number[x] for x in part.column(lang).to_pylist()])[words.texts] * width
                total += np.bincount(np.repeat(base, np.diff(np.append(first, len(grams)))) + grams,
                                     minlength=len(total))
                total += np.bincount(base + BUCKETS + scripts, minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": total[cells]})

    counts = np.zeros(len(languages) * width)
    # at most one row per language and bucket
    for row in sample.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        counts[row.cell] = row.n
    counts = counts.reshape(len(languages), width).T
    grams, scripts = counts[:BUCKETS] + 0.1, counts[BUCKETS:]
    scores = np.log(grams / grams.sum(0, keepdims=True)) if languages else grams
    known = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0, keepdims=True), 1)
    known |= ~known.any(1, keepdims=True)    # a script that nobody uses rules nobody out
    return Model(languages, (scores - scores.max(1, keepdims=True)).astype(np.float32)
                 if languages else scores.astype(np.float32), np.where(known, 0, -1e4).astype(np.float32))


def best_paths(scores: np.ndarray, counts: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best label of every word; ``counts`` are the numbers of words of each text."""
    out = np.zeros(len(scores), np.int16)
    if not len(scores):
        return out
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    longest = int(counts.max())
    # texts that have a word at each step: a prefix of the order
    active = np.searchsorted(-counts[order], -np.arange(longest), "left")
    from_other = np.zeros(len(scores), np.int16)     # best label before a change
    changed = np.zeros(scores.shape, bool)
    total = np.zeros((active[0], scores.shape[1]), np.float32)
    for step in range(longest):
        n = active[step]
        at, now = starts[:n] + step, total[:n]
        best = now.argmax(1)
        entry = now[np.arange(n), best] - switch
        from_other[at] = best
        changed[at] = now < entry[:, None]
        np.maximum(now, entry[:, None], out=now)
        now += scores[at]
        now -= now.max(1, keepdims=True)
    label = np.zeros(active[0], np.int16)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        ending = active[step + 1] if step + 1 < longest else 0
        label[ending:n] = total[ending:n].argmax(1)
        at = starts[:n] + step
        out[at] = label[:n]
        label[:n] = np.where(changed[at, label[:n]], from_other[at], label[:n])
    return out


def _blocks(batches: Iterator[pa.RecordBatch], model: Model, text: str) -> Iterator[tuple]:
    held: list[tuple] = []
    size = 0
    for part, texts in parts(batches, text):
        words, scores = model.score_words(texts)
        held.append((part, scores, words.counts))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def label_languages(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",),
                    text: str = "text") -> DataFrame:
    """Per document: ``lang_pred``, its share of the words as ``score``, and language ``spans``.

    A span is (language, first word, number of words), counting words of
    letters. Whole texts are read. A null text, or one without a letter, is
    ``und`` with score 0 and no spans.
    """
    names = pa.array([*model.languages, UNKNOWN])
    unknown, sent = len(model.languages), docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _blocks(batches, sent.value, text):
            counts = np.concatenate([c for _, _, c in held])
            labels = best_paths(np.concatenate([s for _, s, _ in held]), counts) if unknown \
                else np.zeros(counts.sum(), np.int16)
            owner = np.repeat(np.arange(len(counts)), counts)
            votes = np.bincount(owner * (unknown + 1) + labels,
                                minlength=len(counts) * (unknown + 1)).reshape(len(counts), -1)
            lettered = counts > 0
            # words are runs of letters or any other characters beyond ASCII
            column = pa.chunked_array([p.column(text) for p, _, _ in held]).combine_chunks()
            whole = Texts(column)
            table = np.zeros(256, bool)
            table[0x41:0x5B] = table[0x61:0x7B] = True
            ascii_letters = np.diff(np.concatenate([[0], np.cumsum(table[whole.data])])[whole.bounds])
            for i in np.flatnonzero(lettered & (ascii_letters == 0)):
                lettered[i] = any(map(str.isalpha, column[int(i)].as_py()))
            best = np.where(lettered, votes.argmax(1), unknown)
            score = np.where(lettered, votes.max(1) / np.maximum(counts, 1), 0.0)
            first = np.cumsum(counts) - counts
            start = np.ones(len(labels), bool)
            start[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
            start &= lettered[owner]
            at = np.flatnonzero(start)
            after = np.append(at[1:], len(labels))
            after = np.minimum(after, (first + counts)[owner[at]])
            spans = pa.StructArray.from_arrays(
                [names.take(pa.array(labels[at])), pa.array(at - first[owner[at]]), pa.array(after - at)],
                ["lang", "word", "n_words"])
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[at], minlength=len(counts)))])
            yield pa.RecordBatch.from_arrays(
                [*(pa.chunked_array([p.column(c) for p, _, _ in held]).combine_chunks() for c in keep),
                 names.take(pa.array(best)), pa.array(score),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), spans)],
                names=[*keep, "lang_pred", "score", "spans"])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.select(*keep, text).mapInArrow(label, ", ".join(
        [*kinds, "lang_pred string", "score double",
         "spans array<struct<lang:string,word:long,n_words:long>>"]))


def predict_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one.

    Documents whose ``crc32(doc_id) mod 3`` is 1 are held out for judging the
    predictions; a null doc_id is never learned from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
    return label_languages(docs, train(known)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
