"""The tree of conversation beginnings: which turns conversations share, and what sharing saves.

Every distinct sequence of first turns is a node. Totals over subtrees are found by tree
contraction: rounds that rake all leaves into their parents and splice out nodes with a
single child, so that wide trees and long chains alike shrink by a fixed share per round.
Afterwards the spliced nodes are put back, latest first, each with the total of its child.
"""

import hashlib
import operator
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
ROOT = "0" * 32
TURNS_PER_PART = 4096
IDS_PER_PIECE = 1000
EMPTY = hashlib.sha256().hexdigest()


def _running(rows: DataFrame, order: list[Column], values: list[str], fold: Callable, plus: Callable) -> DataFrame:
    """Replace each of ``values`` by what ``fold`` makes of it over the conversation so far, this row included.

    ``part`` cuts a conversation into pieces that follow each other, so that one with very
    many turns is spread over tasks; each piece starts from the totals of those before it.
    """
    parts = rows.groupBy("conv_id", "part").agg(*[fold(v).alias(f"{v} so far") for v in values])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("conv_id", "part", *[F.coalesce(fold(f"{v} so far").over(earlier), F.lit(0)).alias(f"{v} before") for v in values])
    within = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.join(before, ["conv_id", "part"]).withColumns({v: plus(F.col(f"{v} before"), fold(v).over(within)) for v in values})
    return found.drop("part", *[f"{v} before" for v in values])


def number_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)``: the turns of each conversation, numbered from 0.

    Turns come in the order of ``turn``, null first; turns of the same number in the order
    of role and text. A null role or text is empty. Rows without ``conv_id`` are left out.
    """
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
        F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(-(1 << 62))).alias("part"), F.lit(1).cast("long").alias("position"),
    )
    found = _running(rows, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], ["position"], F.sum, operator.add)
    return found.select("conv_id", (F.col("position") - 1).alias("position"), "role", "text")


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one on.

    ``turns(conv_id, position, role, text)`` are numbered from 0 without gaps, as by
    :func:`number_turns`; ``conversations(conv_id)`` names all conversations, also those
    without turns. Columns: ``conv_id``, the smallest conversation that begins so, which
    together with ``depth``, the number of turns, names the node; ``parent_conv_id``, that of
    the beginning one turn shorter (null at the root); ``n_convs``; ``n_children``;
    ``n_leaves``, the childless nodes of the subtree; ``saved_tokens``, the words of the
    subtree's turns that need no second processing, as every conversation but the first
    meets them again; ``ends_sha256``, a digest of the conversations that end here.

    Without conversations there are no rows. A beginning is told by 128 bits of hashes of
    its turns. Joins with a parent of very many children are left to skew splitting.
    """
    lanes = ["one", "two"]
    rows = turns.select(
        "conv_id", "position", F.floor(F.col("position") / TURNS_PER_PART).alias("part"), F.regexp_count("text", F.lit(WORD)).alias("words"),
        F.xxhash64("position", "role", "text").alias("one"), F.xxhash64(F.lit("second"), "text", "position", "role").alias("two"),
    ).withColumns({f"own {lane}": F.col(lane) for lane in lanes}).checkpoint()  # texts are read once
    places = _running(rows, [F.col("position")], lanes, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    above = [F.col(lane).bitwiseXOR(F.col(f"own {lane}")) for lane in lanes]
    members = (
        places.select("conv_id", (F.col("position") + 1).alias("depth"), _name(*lanes).alias("node"), _name(*above).alias("parent"), F.col("words").cast("long").alias("words"))
        .union(conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().select("conv_id", F.lit(0).cast("long"), F.lit(ROOT), F.lit(None).cast("string"), F.lit(0).cast("long")))
        .checkpoint()
    )
    nodes = members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.count("*").alias("n_convs"), F.first("words").alias("words")
    ).checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    own = nodes.select("node", "parent", "depth", "n_children", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    ends = members.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return (
        nodes.join(subtree_totals(own, ["n_leaves", "saved_tokens"]), "node")
        .join(parents, "parent", "left")
        .join(id_digests(ends), "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(EMPTY)).alias("ends_sha256"))
    )


def _name(one: Column | str, two: Column | str) -> Column:
    return F.concat(*[F.lpad(F.hex(c), 16, "0") for c in (one, two)])


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``(node, *values)``: the sums of ``values`` over each node's subtree in ``tree(node, parent, depth, n_children, *values)``.

    The parent of the root is null. Each state holds, beside a node's own sums so far, what
    is added on the way up to its parent (``up``): the sums of the nodes spliced out there.
    """
    ups = [f"up {v}" for v in values]
    both = list(zip(values, ups, strict=True))
    state = tree.select("node", "parent", "depth", F.col("n_children").alias("n"), *values, *[F.lit(0).cast("long").alias(u) for u in ups]).checkpoint()
    bits = max(1, int(state.agg(F.max("depth")).first()[0] or 0).bit_length())
    finished, spliced, turn = [state.where("n = 0").select("node", *values)], [], 0
    while True:
        # Rake: a node without children is finished, and goes after its total has gone to its parent.
        kept = F.col("n") > 0
        below = state.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(kept).alias("left"), *[F.min(F.when(kept, F.col(c))).alias(f"child {c}") for c in ["node", "depth", *ups]],
            *[F.coalesce(F.sum(F.when(~kept, F.col(v) + F.col(u))), F.lit(0)).alias(f"gained {v}") for v, u in both],
        )
        # Compress: of the nodes with one child, those are spliced out that have a bit of their
        # depth unset and their child has it set. No two of them are neighbours. With the lowest
        # bit first, this halves a chain in each round; and some bit is so for every such node.
        bit = lambda depth: F.getbit(depth, F.lit(turn % bits)) == 1
        out = (F.col("left") == 1) & F.col("parent").isNotNull() & ~bit("depth") & bit("child depth")
        raked = (
            state.where(kept).join(below, "node")
            .withColumns({v: F.col(v) + F.col(f"gained {v}") for v in values})
            .select("node", "parent", "depth", F.col("left").alias("n"), *values, *ups, F.coalesce(out, F.lit(False)).alias("out"), "child node", *[f"child {u}" for u in ups])
            .checkpoint()
        )
        turn += 1
        if raked.isEmpty():
            break
        finished.append(raked.where("n = 0").select("node", *values))
        spliced.append(raked.where("out").select("node", F.col("child node").alias("child"), *[(F.col(v) + F.col(f"child {u}")).alias(v) for v, u in both]))
        links = raked.where("out").select(F.col("child node").alias("node"), F.col("parent").alias("new parent"), *[(F.col(v) + F.col(u)).alias(f"more {u}") for v, u in both])
        state = raked.where("not out").join(links, "node", "left").select(
            "node", F.coalesce("new parent", "parent").alias("parent"), "depth", "n", *values, *[(F.col(u) + F.coalesce(f"more {u}", F.lit(0))).alias(u) for u in ups]
        )
    found = finished[0]
    for more in finished[1:]:
        found = found.union(more)
    for out in reversed(spliced):
        totals = found.select(F.col("node").alias("child"), *[F.col(v).alias(f"child {v}") for v in values])
        found = found.union(out.join(totals, "child").select("node", *[(F.col(v) + F.col(f"child {v}")).alias(v) for v in values]).checkpoint())
    return found


def id_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 of each node's ids, ascending and joined by commas.

    The ids are first written into pieces of text by many tasks, so that the one that
    digests a node with very many ids reads a thousandth of the rows, one piece after another.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made: list[tuple[str, int, list[str]]] = []
            for node, conv in zip(batch.node, batch.conv_id, strict=True):
                if not made or made[-1][0] != node or len(made[-1][2]) == IDS_PER_PIECE:
                    made.append((node, conv, []))
                made[-1][2].append(str(conv))
            yield pd.DataFrame([(node, first, ",".join(ids)) for node, first, ids in made], columns=["node", "first", "ids"])

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, ids in zip(batch.node, batch.ids, strict=True):
                if name != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    order = ["node", "conv_id"]
    written = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pieces, "node string, first long, ids string")
    return written.repartition("node").sortWithinPartitions("node", "first").mapInPandas(digests, "node string, ends_sha256 string")
