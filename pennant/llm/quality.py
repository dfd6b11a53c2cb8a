"""Quality rules whose cutoffs are certified on labelled documents.

Each rule compares one share of a text, such as repeated words, with a cutoff.
Cutoffs are chosen per stratum (language): among those whose rate of rejecting
good documents is certainly low, the one that parts bad from good documents best.
"Certainly" is an exact binomial upper bound (Clopper-Pearson). For every rule
the cutoffs are tested from the mildest to the strictest and testing stops at
the first failure, which needs no correction along the way; the error level is
shared out evenly between all rules and strata.

A stratum with few labels cannot certify many rules, so it tries only those that
work best on the labels of the other strata, as many as its number of good
documents allows. Neither choice looks at what the tested documents are like, so
the bounds hold. Strata too small for a single rule are tested together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.words import _C, LINES, SPACED, Words, mix, parts

SYMBOLS = "#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_upper", "n_marks")
# Shares that rules are about, as counts to divide: the higher, the worse the text.
SHARES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeats": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_upper", "word_chars"),
    "exclamations": ("n_marks", "n_words"),
}
STEPS = 50          # cutoffs tried between 0 and 1
FALSE_REJECTS = 0.05    # share of good documents that all rules together may reject
ERROR = 0.05        # chance that any certified rate is exceeded


def count_text(words: Words, lines: Words, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The columns COUNTS of each text."""
    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    def repeated(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        return order, same

    table = np.zeros((4, 256), bool)
    table[0] = SPACED != 0
    table[0, 0x80:0xC0] = False     # bytes that continue a character
    table[1, [ord(c) for c in SYMBOLS]] = True
    table[2, 0x41:0x5B] = True
    table[3, ord("!")] = True
    chars, symbols, upper, marks = (per_text(t[data]) for t in table)

    within = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    line_texts, hashes = lines.texts[within > 0], lines.hashes[within > 0]
    order, same = repeated(mix(hashes + line_texts.astype(np.uint64) * _C))
    n_texts = len(bounds) - 1
    again = np.bincount(line_texts[order[1:][same]], minlength=n_texts)

    shingles, at = words.shingles(WINDOW)
    order, same = repeated(mix(shingles + words.texts[at].astype(np.uint64) * _C))
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(words) + WINDOW + 1, np.int64)
    change[at[twice]] += 1
    change[at[twice] + WINDOW] -= 1
    covered = np.bincount(words.texts[np.cumsum(change)[:len(words)] > 0], minlength=n_texts)
    return np.stack([words.counts, chars, symbols, again, covered,
                     np.bincount(line_texts, minlength=n_texts), upper, marks])


def text_counts(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",),
                text: str = "text") -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated five-word windows per document.

    Texts are read whole; a null text counts as empty and has zeros throughout.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in parts(batches, text):
            counts = count_text(Words(texts, SPACED), Words(texts, LINES), texts.data, texts.bounds)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *map(pa.array, counts)],
                                             names=[*keep, *COUNTS])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.select(*keep, text).mapInArrow(count, ", ".join([*kinds, *(f"{c} long" for c in COUNTS)]))


def chance_of_fewer(rejected: int, total: int, rate: float) -> float:
    """Chance to reject at most ``rejected`` of ``total`` at a true ``rate`` above their share.

    Terms are added from the largest down; those left out are under e**-40 of it.
    """
    i = np.arange(rejected, max(-1, rejected - 9 * math.isqrt(rejected) - 10), -1)
    top = math.lgamma(total + 1) - math.lgamma(rejected + 1) - math.lgamma(total - rejected + 1) \
        + rejected * math.log(rate) + (total - rejected) * math.log1p(-rate)
    steps = np.log(np.maximum(i[:-1], 1) / (total - i[:-1] + 1)) + math.log1p(-rate) - math.log(rate)
    return float(np.exp(top + np.concatenate([[0.0], np.cumsum(steps)])).sum())


def certain(rejected: int, total: int, limit: float, error: float) -> bool:
    """The true rate is under ``limit``, but for a chance of ``error`` (Clopper-Pearson)."""
    return rejected < limit * total and chance_of_fewer(rejected, total, limit) <= error


class Cutoff(NamedTuple):
    """Texts of a stratum whose share is at or over ``cutoff`` steps are rejected."""

    stratum: str | None
    rule: str
    cutoff: int


def certify(counts: list[tuple[str | None, str, int, int, int]], false_rejects: float = FALSE_REJECTS,
            error: float = ERROR) -> list[Cutoff]:
    """Cutoffs from (stratum, rule, step, good documents, bad documents) counts.

    A rule without enough labelled good documents to certify any cutoff, or
    that would reject no bad document, gets none and rejects nothing. For
    strata that are tested together, the bound holds for all of them together.
    """
    tables: dict[str | None, dict[str, np.ndarray]] = {}
    for stratum, rule, step, good, bad in counts:
        table = tables.setdefault(stratum, {}).setdefault(rule, np.zeros((2, STEPS + 1), np.int64))
        table[:, step] += good, bad
    rules = sorted({rule for own in tables.values() for rule in own})
    nothing = np.zeros((2, STEPS + 1), np.int64)

    def together(strata: list[str | None]) -> dict[str, np.ndarray]:
        return {rule: sum((tables[s].get(rule, nothing) for s in strata), nothing) for rule in rules}

    def affordable(table: dict[str, np.ndarray], groups: int) -> int:
        """How many rules can be certified if they reject no good document."""
        good = max(int(own[0].sum()) for own in table.values())
        return max((k for k in range(1, len(rules) + 1)
                    if certain(0, good, false_rejects / k, error / groups / k)), default=0)

    small = [s for s in tables if not affordable(together([s]), len(tables))]
    groups = [[s] for s in tables if s not in small] + ([small] if small else [])
    every, out = together(list(tables)), []
    for strata in groups:
        table = together(strata)
        count = affordable(table, len(groups))
        others = {rule: _gains(every[rule] - table[rule]).max() for rule in rules}
        for rule in sorted(rules, key=others.get, reverse=True)[:count]:
            gains, rejected = _gains(table[rule]), table[rule][0, ::-1].cumsum()[::-1]
            best, most = None, 0.0
            for step in range(STEPS, 0, -1):
                if not certain(int(rejected[step]), int(rejected[0]), false_rejects / count, error / len(groups) / count):
                    break
                if gains[step] > most:
                    best, most = step, gains[step]
            if best:
                out += [Cutoff(stratum, rule, best) for stratum in strata]
    return out


def _gains(table: np.ndarray) -> np.ndarray:
    """Share of bad documents that a cutoff at each step rejects, less that of good ones."""
    good, bad = table[:, ::-1].cumsum(1)[:, ::-1]
    return bad / max(bad[0], 1) - good / max(good[0], 1)


def share_step(rule: str) -> Column:
    """A rule's share in whole steps of 1 / STEPS; 0 for a text without words."""
    part, whole = SHARES[rule]
    share = F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return F.least(F.floor(share * STEPS), F.lit(STEPS)).cast("int")


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts, ``base_failed`` and the verdict ``kept`` of every document.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a
    null in either say nothing, and a document labelled twice counts twice.
    Documents without a stratum form one of their own. Texts under ten words or
    with over a fifth of their words in repeated windows fail whatever the
    labels say.
    """
    counted = text_counts(docs.withColumn("stratum", F.col(stratum).cast("string")),
                          ("doc_id", "stratum"))
    steps = [share_step(rule).alias(rule) for rule in SHARES]
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    # one row per stratum, rule and step: a bounded table of counts
    table = (counted.select("doc_id", "stratum", *steps).join(known, "doc_id")
             .unpivot(["stratum", "quality"], list(SHARES), "rule", "step")
             .groupBy("stratum", "rule", "step")
             .agg(F.sum("quality").cast("long").alias("good"), F.sum(1 - F.col("quality")).cast("long").alias("bad")))
    cutoffs = certify([tuple(r) for r in table.collect()])
    fails = F.lit(False)
    for cut in cutoffs:
        fails |= F.col("stratum").eqNullSafe(F.lit(cut.stratum)) & \
            (share_step(cut.rule) >= cut.cutoff)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counted.withColumn("base_failed", base).withColumn("kept", ~base & ~fails)
            .select("doc_id", *COUNTS[:5], "base_failed", "kept", *COUNTS[5:]))
