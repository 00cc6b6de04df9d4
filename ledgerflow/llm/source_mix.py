"""Mix the sources of a corpus to target weights, repeating documents where a source is short.

A document may belong to several sources. Documents are summed up by the set of sources
they belong to, and a min-cost flow sends the words of each set to the quotas of its
sources. A second or third use of the same words costs more than a first, so repetition is
spread as evenly as the quotas allow. Each set then takes its share from its documents in
a seeded order, without gathering them anywhere.
"""

import heapq
import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
Source = str | None


def source_targets(sizes: dict[Source, int], weights: Sequence[float], max_repeats: int = 3) -> dict[Source, float]:
    """Words wanted of each source: all words together, shared by weight.

    Sources come in code point order, null last, and take ``weights`` in turn, over and
    over. No source gives more than ``max_repeats`` times its size; what is over is shared
    among the others by weight, until none is above.
    """
    open_ = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets: dict[Source, float] = {}
    left = sum(sizes.values())
    while open_:
        whole = sum(open_.values())
        full = [s for s, w in open_.items() if left * w / whole > max_repeats * sizes[s]]
        if not full:
            return targets | {s: left * w / whole for s, w in open_.items()}
        for s in full:
            del open_[s]
            targets[s] = float(max_repeats * sizes[s])
            left -= max_repeats * sizes[s]
    return targets


def route(patterns: dict[tuple[Source, ...], int], quotas: dict[Source, int], max_repeats: int = 3) -> dict[tuple[Source, ...], list[int]]:
    """Words that each set of sources gives to each of its sources, by a min-cost flow.

    The k-th use of a word costs k. Paths are added in the order of their cost, so the flow
    is the largest possible, and the cheapest of these. Sources that no document links, even
    by way of others, have flows of their own.
    """
    group = {s: s for s in quotas}

    def first(source: Source) -> Source:
        while group[source] != source:
            group[source] = source = group[group[source]]
        return source

    for pattern in patterns:
        for source in pattern[1:]:
            group[first(source)] = first(pattern[0])
    linked: dict[Source, dict[tuple[Source, ...], int]] = defaultdict(dict)
    for pattern, size in patterns.items():
        if pattern:
            linked[first(pattern[0])][pattern] = size
    routed = {(): []}
    for some in linked.values():
        routed |= _flow(some, {s: quotas[s] for p in some for s in p}, max_repeats)
    return routed


def _flow(patterns: dict[tuple[Source, ...], int], quotas: dict[Source, int], max_repeats: int) -> dict[tuple[Source, ...], list[int]]:
    """The flow of :func:`route` among linked sources, by successive shortest paths."""
    graph: dict[object, dict[object, list]] = defaultdict(dict)  # ends to [room, cost]

    def join(a: object, b: object, room: int, cost: int) -> None:
        graph[a][b], graph[b][a] = [room, cost], [0, -cost]

    for pattern, size in patterns.items():
        for k in range(1, max_repeats + 1):
            join("begin", (pattern, k), size, k)
            join((pattern, k), (pattern, 0), size, 0)
        for source in pattern:
            join((pattern, 0), (source,), size * max_repeats, 0)
    for source, quota in quotas.items():
        join((source,), "end", quota, 0)
    heights: dict[object, int] = defaultdict(int)
    while True:
        cost, back, waiting, tie = {"begin": 0}, {}, [(0, 0, "begin")], 0
        while waiting:
            so_far, _, at = heapq.heappop(waiting)
            if so_far > cost[at]:
                continue
            for to, (room, price) in graph[at].items():
                step = so_far + price + heights[at] - heights[to]
                if room and step < cost.get(to, step + 1):
                    cost[to], back[to], tie = step, at, tie + 1
                    heapq.heappush(waiting, (step, tie, to))
        if "end" not in cost:
            break
        furthest = max(cost.values())
        for node in graph:
            heights[node] += cost.get(node, furthest)
        path = ["end"]
        while path[-1] != "begin":
            path.append(back[path[-1]])
        steps = list(zip(path[1:], path, strict=False))
        amount = min(graph[a][b][0] for a, b in steps)
        for a, b in steps:
            graph[a][b][0] -= amount
            graph[b][a][0] += amount
    return {p: [graph[(s,)][(p, 0)][0] for s in p] for p in patterns}


def mix_sources(documents: DataFrame, weights: Sequence[float] = (1,), max_repeats: int = 3, seed: int = 0, corrections: int = 5, max_patterns: int = 10_000) -> DataFrame:
    """How often the mix takes each document of ``documents(doc_id, sources, text)``.

    ``sources`` is an array of the sources that a document belongs to. Returns one row per
    row: ``doc_id``; ``size``, its words; ``sources``, sorted; ``source_sizes`` and
    ``targets``, words that each of these sources has and is to give, see
    :func:`source_targets`; ``uses``, how often the document is taken for each of them,
    ``max_repeats`` times in all at most. Documents are taken whole; a source stays below its
    target by less than its smallest document, where ``corrections`` suffice.

    A null text has no words. A document without sources is taken for none. Equal rows are
    counted and taken one by one. An empty table gives an empty result. The sums per set of
    sources are gathered on the driver; more than ``max_patterns`` sets are an error.
    """
    spark = documents.sparkSession
    order = F.xxhash64(F.lit(seed), "doc_id")
    sources = F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>"))))
    rows = documents.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.to_json(sources).alias("pattern"), order.alias("order"), F.monotonically_increasing_id().alias("row"),
    ).withColumn("part", F.shiftright("order", 48)).checkpoint()

    sums = rows.groupBy("pattern").agg(F.sum("size")).limit(max_patterns + 1).collect()
    if len(sums) > max_patterns:
        raise ValueError(f"documents belong to more than {max_patterns} different sets of sources")
    names = {r[0]: tuple(json.loads(r[0])) for r in sums}
    patterns = {names[r[0]]: r[1] for r in sums}
    sizes: dict[Source, int] = defaultdict(int)
    for pattern, size in patterns.items():
        for source in pattern:
            sizes[source] += size
    # The words of a document in several sources are shared out once.
    targets = source_targets(sizes, weights, max_repeats)
    routed = route(patterns, {s: round(t) for s, t in targets.items()}, max_repeats)
    plan = []
    for text, pattern in names.items():
        cuts = [0]
        for words in routed[pattern]:
            cuts.append(cuts[-1] + words)
        plan.append((text, patterns[pattern], cuts, list(pattern), [sizes[s] for s in pattern], [targets[s] for s in pattern]))
    schema = "pattern string, total long, cuts array<long>, sources array<string>, source_sizes array<long>, targets array<double>"
    plans = F.broadcast(spark.createDataFrame(plan, schema))  # max_patterns rows at most

    # Words of the set before each document, in seeded order: first of whole parts, then within the part.
    earlier = Window.partitionBy("pattern").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("pattern", "part").agg(F.sum("size").alias("words"))
    parts = parts.select("pattern", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("pattern", "part").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(parts, ["pattern", "part"]).withColumn("last", F.col("before") + F.sum("size").over(within))
    # Each further use of a document lies the set's words further on; its last word decides which source takes it.
    below = lambda cut: F.when(F.col("total") == 0, 0).otherwise(F.greatest(F.lit(0), F.floor((cut - F.col("last")) / F.col("total")) + 1))
    counts = F.transform("cuts", below)
    uses = F.zip_with(F.slice(counts, F.lit(2), F.size("cuts") - 1), F.slice(counts, F.lit(1), F.size("cuts") - 1), lambda b, a: (b - a).cast("int"))
    taken = placed.join(plans, "pattern").select("doc_id", "size", "sources", "source_sizes", "targets", uses.alias("uses"), "order", "row").checkpoint()
    more: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))
    for _ in range(corrections):
        found = _fitting(_used_more(taken, more), {s: int(t) for s, t in targets.items()}, max_repeats)
        for row, place in found:
            more[row][place] += 1
        if not found:
            break
    return _used_more(taken, more).drop("order", "row")


def _used_more(taken: DataFrame, more: dict[int, dict[int, int]]) -> DataFrame:
    """``taken`` with more uses of some documents: at most ``corrections`` for each source."""
    if not more:
        return taken
    table = F.broadcast(taken.sparkSession.createDataFrame([(row, dict(n)) for row, n in more.items()], "row long, more map<int,int>"))
    uses = F.transform("uses", lambda n, i: n + F.coalesce(F.try_element_at("more", i.cast("int")), F.lit(0)))
    return taken.join(table, "row", "left").withColumn("uses", uses).select(*taken.columns)


def _fitting(taken: DataFrame, quotas: dict[Source, int], max_repeats: int) -> list[tuple[int, int]]:
    """For each source, the largest document whose further use its quota still has room for."""
    in_all = F.aggregate("uses", F.lit(0), lambda a, n: a + n)
    uses = taken.select("size", "order", "doc_id", "row", in_all.alias("in all"), F.posexplode(F.arrays_zip("sources", "uses")).alias("place", "use"))
    uses = uses.select("*", F.col("use.sources").alias("source"), (F.col("size") * F.col("use.uses")).alias("words"))
    room = {r.source: quotas[r.source] - r.words for r in uses.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    if not any(n > 0 for n in room.values()):
        return []
    table = F.broadcast(taken.sparkSession.createDataFrame(list(room.items()), "name string, room long"))
    free = uses.where((F.col("in all") < max_repeats) & (F.col("size") > 0)).join(table, F.col("source").eqNullSafe(F.col("name")) & (F.col("size") <= F.col("room")))
    best = free.groupBy("source").agg(F.min(F.struct((-F.col("size")).alias("less"), "order", "doc_id", "row", "place")).alias("best")).collect()
    # One use of a document is added at a time, so that it stays within its repeats.
    return list({r.best.row: r.best.place for r in best}.items())
