"""Jobs that compare rows with each other: duplicates, passages, mixing and embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pennant.llm import graph, lines, mixing, near_duplicates, passages, vectors
from pennant.llm.words import parts

SCHEMA = "doc_id long, text string, source string, id string"


def make(spark, texts):
    """Documents whose extra column ``id`` clashes with a name that the jobs use."""
    return spark.createDataFrame([(i, t, "s", "x") for i, t in texts], SCHEMA)


def prose(seed, n):
    random = np.random.default_rng(seed)
    return [f"{a}{b}" for a, b in zip(random.choice(list("bcdfgklm"), n), random.integers(0, 900, n), strict=True)]


def test_components_of_paths_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(5, k) for k in range(6, 20)] + [(6, 5), (7, 7)]
    found = {r.id: r.component for r in graph.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 131)} | {i: 5 for i in range(5, 20)}
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicate_classes(spark):
    words = prose(1, 300)
    near = [*words[:100], "changed", *words[101:]]
    docs = make(spark, [(3, " ".join(words)), (4, " ".join(near)), (9, " ".join(near)), (5, " ".join(prose(2, 300))),
                        (6, None), (7, ""), (8, "###"), (10, "a b"), (11, "A, b!"), (3, " ".join(words)), (None, "a b")])
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert found == {3: 3, 4: 3, 9: 3, 5: 5, 6: 6, 7: 6, 8: 8, 10: 10, 11: 10}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 3, 5, 6, 8, 10]


def test_no_link_is_lost_between_edited_versions_of_a_text(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    random, words = np.random.default_rng(8), prose(7, 200)
    texts = [" ".join(prose(seed, 50)) for seed in range(100, 300)]
    for spots in random.integers(1, 6, 60):
        own = np.array(words, dtype=object)
        own[random.choice(200, spots, replace=False)] = [f"edit{k}" for k in random.integers(0, 1 << 30, spots)]
        texts.append(" ".join(own))
    docs = make(spark, list(enumerate(texts)))
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}

    idf, sets = near_duplicates.word_frequencies(docs), []
    for text in texts:
        (_, part), = parts([pa.record_batch({"text": [text]})])
        sets.append(near_duplicates.weighted_shingles(part, idf)[:2])
    links = [(a, b) for a in range(len(texts)) for b in range(a)
             if near_duplicates.similarity(sets[a], sets[b]) >= 0.8]
    want = list(range(len(texts)))      # the smallest id that links reach
    for _ in want:
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    assert found == dict(enumerate(want))
    assert 200 < len(set(want)) < len(texts)


def test_samples_collide_as_often_as_sets_are_similar():
    random = np.random.default_rng(5)
    shingles = np.unique(random.integers(1, 1 << 43, 60, dtype=np.uint64))
    weights = random.uniform(0.5, 4, len(shingles)).astype(np.float32)
    other = weights * random.uniform(0.5, 1.5, len(weights)).astype(np.float32)
    same = 0
    for k in range(60):
        own = shingles + np.uint64(k << 20)
        keys = [near_duplicates.draw(own, w, np.zeros(len(own), np.int64), 1)[0][0] for w in (weights, other)]
        same += (keys[0] == keys[1]).mean() / 60
    similar = near_duplicates.similarity((shingles, weights), (shingles, other))
    assert same == pytest.approx(similar ** near_duplicates.ROWS, abs=0.1)


def test_repeated_lines_go_and_the_earliest_stay(spark):
    line, short = " ".join(prose(3, 14)), "two words"
    swapped, longer = line.replace(line.split()[6], "new"), "extra " + line
    far = " ".join(line.split()[2:] + ["x", "y"])
    docs = make(spark, [(1, f"{short}\n{line}\nend"), (2, f"{line}\n\n{short}"), (3, f"a start\n{swapped}"),
                        (4, f"{longer}\n{far}"), (5, None), (6, ""), (7, f"{far}\n{far}"), (None, line)])
    out = lines.drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_removed"]
    found = {r.doc_id: (r.text, r.n_removed) for r in out.collect()}
    assert found == {1: (f"{short}\n{line}\nend", 0), 2: ("", 2), 3: ("a start", 1), 4: (far, 1),
                     5: (None, 0), 6: ("", 0), 7: ("", 2), None: (line, 0)}


def test_lines_meet_every_earlier_line_within_one_edit(spark):
    core = " ".join(prose(4, 10))
    texts = [f"x {core}", f"q {core}", f"{core} y", f"{core} z"]
    found = {tuple(r) for r in lines.repeated_lines(make(spark, enumerate(texts))).collect()}
    assert found == {(1, 0), (3, 0)}
    found = {tuple(r) for r in lines.repeated_lines(make(spark, enumerate([*texts, core]))).collect()}
    assert found == {(1, 0), (3, 0), (4, 0)}
    found = {tuple(r) for r in lines.repeated_lines(make(spark, enumerate([texts[0], core, texts[2]]))).collect()}
    assert found == {(1, 0), (2, 0)}


def test_repeated_lines_equal_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(8)
    texts = ["\n".join(" ".join(random.choice(list("abcd"), random.integers(0, 10))) for _ in range(8)) for _ in range(50)]

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    every = [(d, n, line.split()) for d, text in enumerate(texts) for n, line in enumerate(text.split("\n")) if line]
    want = {(d, n) for k, (d, n, own) in enumerate(every)
            if any(own == b or (min(len(own), len(b)) >= 5 and edits(own, b) < 2) for _, _, b in every[:k])}
    found = {tuple(r) for r in lines.repeated_lines(make(spark, enumerate(texts))).collect()}
    assert found == want
    assert 20 < len(want) < len(every) - 20


def test_one_edit():
    assert lines.within_one_edit([1, 2, 3], [1, 9, 3]) and lines.within_one_edit([1, 2], [1, 2, 3])
    assert lines.within_one_edit([], []) and not lines.within_one_edit([1, 2, 3], [3, 2, 1])


def test_passages_shared_with_earlier_documents(spark):
    passage, changed = prose(6, 60), prose(6, 60)
    changed[30] = "other"
    texts = [(1, [*prose(7, 90), *passage]), (2, [*passage, *prose(8, 70)]), (3, [*prose(9, 20), *changed]),
             (4, prose(10, 200)), (5, [*prose(11, 80), *passage[:40]])]
    docs = make(spark, [(i, " ".join(t)) for i, t in texts] + [(6, None), (7, "short"), (None, " ".join(passage))])
    found = {(r.doc_id, r.first_word, r.n_words, r.earlier_id, r.earlier_word)
             for r in passages.repeated_passages(docs).collect()}
    assert found == {(2, 0, 60, 1, 90), (3, 20, 60, 1, 90)}


def test_short_quotes_hide_no_passage_of_later_documents(spark):
    texts = []
    for n in range(0, 120, 3):      # a quote of forty words, then two documents with all sixty
        passage = prose(100 + n, 60)
        texts += [(n, [*prose(300 + n, 60), *passage[10:50], *prose(500 + n, 60)]),
                  (n + 1, [*prose(700 + n, 60), *passage]), (n + 2, [*passage, *prose(900 + n, 60)])]
    found = passages.repeated_passages(make(spark, [(i, " ".join(t)) for i, t in texts])).collect()
    assert {(r.doc_id, r.first_word, r.n_words, r.earlier_id, r.earlier_word) for r in found} == \
        {(n + 2, 0, 60, n + 1, 60) for n in range(0, 120, 3)}


def test_passages_with_changed_words_are_found(spark):
    texts = []
    for n in range(0, 200, 2):
        passage = prose(1000 + n, 60)
        changed = [f"new{i}" if i % 10 == 5 else w for i, w in enumerate(passage)]
        texts += [(n, [*prose(2000 + n, 60), *passage]), (n + 1, [*changed, *prose(3000 + n, 60)])]
    found = passages.repeated_passages(make(spark, [(i, " ".join(t)) for i, t in texts])).collect()
    assert len({r.doc_id for r in found}) >= 90


def test_smallest_shingles_stand_for_all_runs():
    random = np.random.default_rng(12)
    shingles, texts = random.integers(0, 1 << 60, 300, dtype=np.uint64), np.repeat([0, 1], [180, 120])
    keys = [int(k) >> 32 for k in near_duplicates.mix(shingles ^ passages._SEEDS[0])]
    wanted = {min(range(i, i + 46), key=lambda j: (keys[j], j)) for i in range(300 - 45) if texts[i] == texts[i + 45]}
    assert set(passages.compact_windows(shingles, texts, 0).tolist()) == wanted


def test_targets_share_out_what_small_sources_cannot_give():
    targets = mixing.source_targets({"a": 10, "b": 1000, "c": 1000, None: 0})
    assert targets["a"] == 20 and targets[None] == 0
    assert sum(targets.values()) == pytest.approx(1.5 * 2010)
    assert targets["b"] / targets["c"] == pytest.approx(2)


def test_flow_repeats_only_where_fresh_words_run_out():
    given = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 100}, {"a": 150.0, "b": 150.0})
    assert given == pytest.approx({("a",): 100, ("a", "b"): 100, ("b",): 100})
    given = mixing.route({("a",): 100, ("b",): 100}, {"a": 150.0, "b": 50.0})
    assert given == pytest.approx({("a",): 150, ("b",): 50})


def test_flow_serves_small_sources_of_large_corpora():
    given = mixing.route({("a",): 5, ("b",): 10**10}, {"a": 10.0, "b": 1.5e10})
    assert given == {("a",): 10, ("b",): 15 * 10**9}


def test_mix_meets_its_targets_and_repeats_itself(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 9 + 1), [None, "a", "b", "c"][i % 4]) for i in range(4000)]
                                 + [(9000, None, "a"), (None, "x y", "b")], "doc_id long, text string, source string")
    rows = mixing.mix_report(docs).collect()
    taken, target = {}, {}
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
    assert len(rows) == 4002 and all(abs(taken[s] - target[s]) <= 9 for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_report(docs.repartition(5)).collect()))
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_linked_vectors_equal_all_cosines(spark):
    random = np.random.default_rng(8)
    centres = random.normal(size=(60, 24))
    points = np.concatenate([random.normal(size=(200, 24)), centres, centres + random.normal(0, 0.25, (60, 24)),
                             centres[:1] + random.normal(0, 0.05, (80, 24)), centres[1:2], centres[1:2] * 3])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 24), (1003, [None] + [1.0] * 23), (1004, [float("nan")] * 24),
           (1005, [1.0]), (3, rows[3][1])]
    found = {r.vec_id: r for r in vectors.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows) + 6
    units = points / np.linalg.norm(points, axis=1)[:, None]
    links = (units @ units.T >= 0.9).sum(1) - 1
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= links).all() and got.sum() >= 0.97 * links.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1006))
    assert found[60 + 200 + 60].component_id == 200


def test_large_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 7)
    alike = spark.range(60).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), 2 + F.col("id") / 1e5).alias("embedding"))
    rows = vectors.link_vectors(alike).collect()
    assert {(r.n_links, r.component_id) for r in rows} == {(59, 0)}


def test_equal_vectors_count_in_each_others_links(spark):
    rows = spark.range(3000).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.when(
        F.col("id") % 3 == 0, 2.0).otherwise(2.001), F.lit(0.5)).alias("embedding"))
    found = vectors.link_vectors(rows).groupBy("n_links", "component_id").agg(F.count_if("kept")).collect()
    assert [tuple(r) for r in found] == [(2999, 0, 1)]


def test_empty_tables(spark):
    docs = make(spark, [])
    assert near_duplicates.duplicate_classes(docs).count() == 0
    assert lines.drop_repeated_lines(docs).count() == 0
    assert passages.repeated_passages(docs).count() == 0
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_any_length_and_size_link(spark):
    rows = [(1, [1e200, 1e200]), (2, [1e200, 1e200]), (3, [1.0] * 3), (4, [2.0] * 3), (5, [1.0, 0.0]), (6, [1e-200] * 3)]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (0, 5), 6: (2, 3)}


def test_mixing_keeps_columns_of_any_name(spark):
    names = ["doc_id", "text", "source", "k", "grp", "last", "copies", "size", "doc", "place", "n_chars"]
    rows = [(i, "w " * 5, "ab"[i % 2], *range(i, i + 8)) for i in range(200)]
    docs = spark.createDataFrame(rows, names)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == names
    assert {tuple(r) for r in mixed.collect()} <= set(rows) and mixed.count() > 250


def test_passages_of_many_pairs_equal_those_found_match_by_match(monkeypatch):
    monkeypatch.setattr(passages, "WORDS_AT_ONCE", 500)
    random, pairs = np.random.default_rng(3), []
    for n in random.integers(60, 300, 200):
        a = random.integers(0, 40, n).astype(np.uint16)
        b = np.where(random.random(n) < random.choice([0, 0.05, 0.15]), np.uint16(99), a)[random.integers(0, 9):]
        at = random.integers(0, len(b), 8)
        pairs.append((a, b, sorted({(int(x), int(y)) for y in at for x in np.flatnonzero(a == b[y])[:3]} | {(0, 0)})))

    def best_run(same, at):
        sums = [[sum(1 if s else -passages.MISS for s in part[:k]) for k in range(1, len(part) + 1)]
                for part in (same[at:], same[at::-1])]
        return at - int(np.argmax(sums[1])), at + int(np.argmax(sums[0])) + 1

    wanted = []
    for number, (a, b, matches) in enumerate(pairs):
        runs = []
        for x, y in matches:
            if not any(s <= x < e and x - y == s - t for s, e, t, _ in runs):
                low, n = min(x, y), min(x, y) + min(len(a) - x, len(b) - y)
                same = (a[x - low:x - low + n] == b[y - low:y - low + n]).tolist()
                left, right = best_run(same, low)
                runs.append([x - low + left, x - low + right, y - low + left, sum(same[left:right])])
        joined = []
        for s, e, t, equal in sorted(runs):
            last = joined[-1] if joined else None
            if last and s <= last[1] + passages.SHINGLE and abs((s - t) - (last[0] - last[2])) <= passages.DRIFT:
                last[3] += round(equal * max(0, e - max(s, last[1])) / max(e - s, 1))
                last[1] = max(last[1], e)
            else:
                joined.append([s, e, t, equal])
        wanted += [(number, s, e - s, t, equal) for s, e, t, equal in joined if e - s >= passages.WORDS]
    x, y, pair = np.array([(x, y, k) for k, (_, _, matches) in enumerate(pairs) for x, y in matches]).T
    (a, ends), (b, other_ends) = ((np.concatenate(t), np.cumsum([len(w) for w in t])) for t in list(zip(*pairs, strict=True))[:2])
    assert wanted and list(passages.shared_runs(a, b, x, y, ends, other_ends, pair)) == wanted
