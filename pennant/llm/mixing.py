"""Choosing documents so that every source contributes its target number of words.

Documents may belong to several sources. They are grouped by the set of sources
that they belong to, so the problem that has to be solved is small: how many
words each group gives to each of its sources. It is a flow from groups to
sources in which a group's words can be used again at a rising cost, so that
repeats are only used where fresh words run out. Documents are then taken in a
random but repeatable order until their group has given its share.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pennant.llm.graph import settle

WEIGHTS = (5, 2, 1)     # of the sources in turn
SHARE = 1.5             # words to take, as a share of all words
REPEATS = 2             # times that a document may be taken
BUCKETS = 1 << 12       # cuts of the random order that are added up first
SEED = 20240607


def word_count(text: str = "text") -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], share: float = SHARE,
                   weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources are weighted in code point order, null last. None is asked for more
    than ``repeats`` times its words; what it can't give goes to the others by
    their weights.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_, left = dict.fromkeys(names, 0.0), list(names), share * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > repeats * sizes[s]]
        if not full:
            targets |= {s: unit * weight[s] for s in open_}
            break
        for s in full:
            targets[s] = float(repeats * sizes[s])
            left -= targets[s]
            open_.remove(s)
    return targets


def route(groups: dict[tuple, int], targets: dict[str | None, float],
          repeats: int = REPEATS) -> dict[tuple, int]:
    """Words that each group of documents gives in all, at the least cost of repeats.

    The k-th use of a group's words costs k - 1 a word. Flow is added along the
    cheapest path that is left until no source can get more. It is counted in
    whole words, so that the smallest source is served in a corpus of any size.
    """
    start, end = ("start",), ("end",)
    room: dict[tuple, dict[tuple, float]] = {}
    cost: dict[tuple[tuple, tuple], int] = {}

    def arc(a: tuple, b: tuple, size: float, price: int) -> None:
        room.setdefault(a, {})[b] = size
        room.setdefault(b, {}).setdefault(a, 0)
        cost[a, b], cost[b, a] = price, -price

    for group, size in groups.items():
        for use in range(repeats):
            arc(start, ("use", use, group), size, use)
            arc(("use", use, group), ("group", group), size, 0)
        for source in set(group):
            arc(("group", group), ("source", source), float("inf"), 0)
    for source, target in targets.items():
        arc(("source", source), end, round(target), 0)
    while start in room:
        best, back, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for b, size in room[a].items():
                if size > 0 and best[a] + cost[a, b] < best.get(b, float("inf")):
                    best[b], back[b] = best[a] + cost[a, b], a
                    queue.append(b)
        if end not in back:
            break
        path = [end]
        while path[-1] != start:
            path.append(back[path[-1]])
        steps = list(zip(path[1:], path[:-1], strict=True))
        size = min(room[a][b] for a, b in steps)
        for a, b in steps:
            room[a][b] -= size
            room[b][a] += size
    return {g: sum(room[("use", use, g)].get(start, 0) for use in range(repeats)) for g in groups}


def place_in_order(key: str) -> Column:
    """A document's place in the random order: 63 bits from its id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), key), 1)


def plan_copies(sized: DataFrame, give: dict[tuple, int], sizes: dict[tuple, int]) -> DataFrame:
    """(grp, copies, last): every document of a group is taken ``copies`` times, and once
    more if its place in the random order is ``last`` or before.

    ``sized`` has grp, place and size. Sizes are first added up in cuts of the order; only
    the cut in which a group's share ends is looked at document by document.
    """
    spark, width = sized.sparkSession, (1 << 63) // BUCKETS
    rows = [(list(g), give[g] // sizes[g] if sizes[g] else 0,
             float(give[g] % sizes[g]) if sizes[g] else 0.0) for g in give]
    wanted = F.broadcast(spark.createDataFrame(rows, "grp array<string>, copies int, rest double"))
    same = F.to_json(F.struct("grp"))       # null-safe and short
    wanted = wanted.withColumn("k", same).drop("grp")
    cuts = sized.groupBy(same.alias("k"), F.floor(F.col("place") / F.lit(width)).alias("cut")) \
        .agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("k").orderBy("cut"))
    cut = cuts.withColumn("upto", upto).join(wanted, "k").where("upto >= rest and upto - size < rest") \
        .select("k", "cut", (F.col("upto") - F.col("size")).alias("before"), "rest")
    # one row per group
    inside = sized.select(same.alias("k"), "place", "size", F.floor(F.col("place") / F.lit(width)).alias("cut")) \
        .join(F.broadcast(cut), ["k", "cut"])
    reached = F.sum("size").over(Window.partitionBy("k").orderBy("place")) + F.col("before")
    last = inside.withColumn("off", F.abs(reached - F.col("rest"))).groupBy("k").agg(
        F.min_by("place", F.struct("off", "place")).alias("place"), F.min("off").alias("off"),
        F.first(F.col("rest") - F.col("before")).alias("none"), F.first("cut").alias("cut"))
    # stopping ahead of the cut may come closer than any document in it
    last = last.select("k", F.when(F.col("none") < F.col("off"), F.col("cut") * F.lit(width) - 1)
                       .otherwise(F.col("place")).alias("last"))
    plan = wanted.join(last, "k", "left").select("k", "copies", F.coalesce("last", F.lit(-1)).alias("last"))
    return spark.createDataFrame(plan.collect(), plan.schema)


def mix_sources(docs: DataFrame, sources: Column, share: float = SHARE, key: str = "doc_id",
                text: str = "text", repeats: int = REPEATS) -> tuple[DataFrame, dict, dict]:
    """How often each document is taken: ``doc`` (all its columns), ``size`` in words and ``copies``.

    ``sources`` is the array of sources that a document belongs to; null is a
    source of its own. Also returned are the words and the target of each
    source. Documents with the same key are taken alike; a text without words
    has size 0 and is never short of its target. Texts do not move: only sizes
    are added up, and the plan, a row for each set of sources, is sent out.
    """
    # the documents' own columns stay in a struct, whatever their names
    docs = docs.select(F.struct(*docs.columns).alias("doc"), word_count(text).alias("size"),
                       F.array_sort(F.array_distinct(sources)).alias("grp"), place_in_order(key).alias("place"))
    sized = settle(docs.select("grp", "place", "size"))
    groups = {tuple(r.grp): r.size for r in sized.groupBy("grp").agg(F.sum("size").alias("size")).collect()}
    sizes: dict[str | None, int] = {}
    for group, size in groups.items():
        for source in group:
            sizes[source] = sizes.get(source, 0) + size
    targets = source_targets(sizes, share, repeats=repeats)
    plan = plan_copies(sized, route(groups, targets, repeats), groups)
    again = (F.col("place") <= F.col("last")).cast("int")
    taken = docs.withColumn("k", F.to_json(F.struct("grp"))).join(F.broadcast(plan), "k", "left") \
        .select("doc", "size", F.coalesce(F.col("copies") + again, F.lit(0)).alias("copies"))
    return taken, sizes, targets


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words taken from it."""
    taken, sizes, targets = mix_sources(docs.select("doc_id", "source", "text"), F.array("source"))
    spark = docs.sparkSession
    per_source = F.broadcast(spark.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "name string, source_size long, target double"))
    return taken.join(per_source, F.col("doc.source").eqNullSafe(F.col("name")), "left").select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
