"""Finding licence notices in whole texts with a positional index of rare words.

Every licence template is posted under its rarest words: those found in the
fewest documents of the corpus. Where a document holds such a word, the word's
place less its position in the template says where a notice would start. Starts
on which several rare words agree are compared with the whole template, and
count if most of its words stand at their places and its key phrases are there.
Fixed phrases are found through the same index, with every word required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.llm.words import FOLDED, Texts, Words, parts


class Template(NamedTuple):
    """A licence notice: its label, its words and the phrases that it must hold."""

    label: str
    text: str
    keys: tuple[str, ...]


# Notices of common licences and the phrases that tell them apart.
TEMPLATES = (
    Template("apache-2.0", "licensed under the apache license version 2 0",
             ("apache license", "2 0")),
    Template("mit", "released under the mit license", ("mit license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy "
             "of this software and associated documentation files",
             ("free of charge", "documentation files")),
    Template("gpl-3.0", "licensed under the gnu general public license version 3",
             ("general public license", "version 3")),
    Template("gpl-2.0", "licensed under the gnu general public license version 2",
             ("general public license", "version 2")),
    Template("lgpl", "licensed under the gnu lesser general public license",
             ("lesser general public license",)),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license",)),
    Template("bsd", "redistribution and use in source and binary forms with or without "
             "modification are permitted provided that the following conditions are met",
             ("source and binary forms", "conditions are met")),
    Template("isc", "permission to use copy modify and or distribute this software for any "
             "purpose with or without fee is hereby granted", ("with or without fee",)),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license",
             ("creative commons attribution", "4 0")),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             ("unencumbered software", "public domain")),
)
# Phrases whose every place is reported, and their labels.
PHRASES = (
    Template("cc-by", "cc by", ("cc by",)),
    Template("gpl", "general public license", ("general public license",)),
    Template("reserved", "all rights reserved", ("all rights reserved",)),
)
RARE_WORDS = 4      # words that each template is posted under
SLACK = 2           # places by which inserted or missing words may shift a notice
COVERAGE = 0.8      # share of a template's words that must stand at their places


def word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words, equal to those of the same words in documents."""
    return Words(Texts(pa.array([text])), FOLDED).hashes


class Index:
    """Postings of templates under their rarest words."""

    def __init__(self, templates: tuple[Template, ...], counts: dict[int, int]):
        self.templates = templates
        self.words = [word_hashes(t.text) for t in templates]
        self.keys = [[word_hashes(k) for k in t.keys] for t in templates]
        posted = defaultdict(list)
        self.posted = []
        for t, words in enumerate(self.words):
            rare = sorted(range(len(words)), key=lambda i: (counts.get(int(words[i]), 0), i))
            self.posted.append(len(rare[:RARE_WORDS]))
            for i in rare[:RARE_WORDS]:
                posted[int(words[i])].append((t, i))
        self.rare = np.array(sorted(posted), np.uint64)
        entries = [posted[int(w)] for w in self.rare]
        self.first = np.cumsum([0, *map(len, entries)])
        self.entries = np.array([e for own in entries for e in own], np.int64).reshape(-1, 2)

    def starts(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Template, first word and number of agreeing rare words of each possible notice."""
        slot, at = positions(self.rare, words.hashes)
        sizes = self.first[slot + 1] - self.first[slot]
        entry = np.repeat(self.first[slot], sizes) + np.arange(sizes.sum()) \
            - np.repeat(np.cumsum(sizes) - sizes, sizes)
        template, place = self.entries[entry].T
        start = np.repeat(at, sizes) - place
        found, votes = np.unique(np.stack([template, start]), axis=1, return_counts=True)
        return found[0], found[1], votes


def positions(wanted: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``wanted`` hashes stand where in ``hashes``."""
    likely = np.zeros(1 << 16, bool)
    likely[wanted & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(likely[hashes & np.uint64(0xFFFF)])
    slot = np.searchsorted(wanted, hashes[at]).clip(max=len(wanted) - 1)
    same = wanted[slot] == hashes[at]
    return slot[same], at[same]


def holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """The phrase's words stand next to each other somewhere in ``words``."""
    n = len(words) - len(phrase) + 1
    return n > 0 and bool(np.all([words[i:i + n] == w for i, w in enumerate(phrase)], 0).any())


def phrase_places(index: Index, words: Words) -> list[tuple[int, int, int]]:
    """(text, word number, template) wherever a template's words all stand in a row."""
    out = []
    template, start, votes = index.starts(words)
    full = votes >= np.array(index.posted)[template]
    for t, s in zip(template[full], start[full], strict=True):
        own = index.words[t]
        if 0 <= s <= len(words) - len(own) and np.array_equal(words.hashes[s:s + len(own)], own) \
                and words.texts[s] == words.texts[s + len(own) - 1]:
            out.append((int(words.texts[s]), int(s - words.bounds[words.texts[s]]), int(t)))
    return out


def notice_places(index: Index, words: Words) -> list[tuple[int, int, int, float]]:
    """(text, word number, template, coverage) of each notice much like a template."""
    out = {}
    template, start, votes = index.starts(words)
    near = defaultdict(int)
    for t, s, v in zip(template.tolist(), start.tolist(), votes.tolist(), strict=True):
        near[t, s] = v
    for t, s in list(near):
        agreed = sum(near.get((t, s + d), 0) for d in range(-SLACK, SLACK + 1))
        if 2 * agreed < index.posted[t]:
            continue
        own = index.words[t]
        low = min(max(s, 0), len(words) - 1)
        doc = words.texts[low]
        if s < 0 or s < words.bounds[doc]:
            low = words.bounds[doc]
        area = words.hashes[max(low - SLACK, words.bounds[doc]):
                            min(s + len(own) + SLACK, words.bounds[doc + 1])]
        base = s - max(low - SLACK, words.bounds[doc])
        met = sum(bool((area[max(0, base + i - SLACK):max(0, base + i + SLACK + 1)] == w).any())
                  for i, w in enumerate(own))
        if met >= COVERAGE * len(own) and all(holds(area, k) for k in index.keys[t]):
            place = int(low - words.bounds[doc])
            key = (int(doc), t, place // (2 * SLACK + 1))
            out[key] = max(out.get(key, (0.0, 0)), (met / len(own), -place))
    return [(doc, -place, t, share) for (doc, t, _), (share, place) in sorted(out.items())]


def word_documents(docs: DataFrame, templates: tuple[Template, ...],
                   text: str = "text") -> dict[int, int]:
    """In how many documents each word of the templates stands, over all documents."""
    wanted = np.unique(np.concatenate([word_hashes(t.text) for t in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for _, texts in parts(batches, text):
            words = Words(texts, FOLDED)
            slot, at = positions(wanted, words.hashes)
            seen = np.unique(words.texts[at] * len(wanted) + slot)
            total += np.bincount(seen % len(wanted), minlength=len(wanted))
        yield pa.RecordBatch.from_pydict({"slot": np.arange(len(wanted)), "n": total})

    counted = docs.select(text).mapInArrow(count, "slot long, n long")
    # one row per template word, whatever the corpus
    rows = counted.groupBy("slot").agg(F.sum("n").alias("n")).collect()
    return {int(wanted[r.slot]): r.n for r in rows}


MATCHES = "array<struct<label:string,word:long,score:double>>"


def find_licences(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES,
                  phrases: tuple[Template, ...] = PHRASES, text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, phrase places and licence notices.

    ``phrases`` and ``notices`` are arrays of (label, word, score), ``word``
    being the number of the first word. Texts are read whole; a null or empty
    text has no words and no matches. Repeated documents give a row each.
    """
    counts = word_documents(docs, templates + phrases, text)
    of_notices, of_phrases = Index(templates, counts), Index(phrases, counts)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in parts(batches, text):
            words = Words(texts, FOLDED)
            exact: list[list[dict]] = [[] for _ in range(len(texts))]
            close: list[list[dict]] = [[] for _ in range(len(texts))]
            if len(words):
                for doc, place, t in phrase_places(of_phrases, words):
                    exact[doc].append({"label": phrases[t].label, "word": place, "score": 1.0})
                for doc, place, t, share in notice_places(of_notices, words):
                    close[doc].append({"label": templates[t].label, "word": place, "score": share})
            kind = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()),
                                       ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts), pa.array(exact, kind),
                 pa.array(close, kind)], names=["doc_id", "n_words", "phrases", "notices"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, " \
             f"phrases {MATCHES}, notices {MATCHES}"
    return docs.select("doc_id", text).mapInArrow(find, schema)


def licence_report(docs: DataFrame) -> DataFrame:
    """One row per document with its phrase places, its licence labels and a score.

    The score is the best share of a notice's words found, 1 for a fixed phrase
    and 0 without a match.
    """
    labels = F.array_sort(F.array_distinct(F.col("phrases.label")))
    both = F.array_sort(F.array_union("phrases.label", "notices.label"))
    return find_licences(docs).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"), F.array_join(both, ",").alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.score", "notices.score")),
                   F.lit(0.0)).alias("score"))
