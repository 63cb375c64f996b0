"""Links between near-equal vectors, found by NN-descent.

Equal vectors are one node from the start. A first neighbour graph comes from
sorting the nodes along several random projections and comparing close ones.
Each round then brings every node's neighbours and the nodes it is a neighbour of
together, compares them with each other and keeps the closest ones of each:
neighbours of neighbours become neighbours. After each round the graph is
audited against a brute-force search for a sample of nodes, in which a pair counts as
much as a large group; while it misses too many links, lists grow longer and the rounds go
on. Once a round with longer lists would move more vectors than comparing all nodes of a label
in blocks, that is done instead, and no link is missed.

A list full of links cannot tell how many more there are. Lists of linked nodes
are therefore enlarged to the whole group that links connect: its vectors are
compared in blocks, and only counts leave a block, never the pairs.
"""

from __future__ import annotations

import functools
import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.components import components
from runlens.llm.tables import table, written

ORDERS, CODE_BITS, LEAF = 8, 30, 64
NEIGHBOURS = 8
# Nodes searched by brute force in each audit, and the share of their links the graph must hold.
AUDITED, RECALL = 2000, 0.98
# Nodes in a block: of a linked group, and of a whole label.
BLOCK, LABEL_BLOCK = 1024, 2048


@functools.cache
def _directions(length: int) -> np.ndarray:
    """Random projections, the same in every task."""
    return np.random.default_rng(length).standard_normal((ORDERS * CODE_BITS, length))


def _nodes(batches):
    """Unit vectors and a key of what must be equal for two rows to be one node."""
    for batch in batches:
        keys, units, codes = [], [], []
        for values, label in zip(batch.column("embedding").to_pylist(), batch.column("label").to_pylist(), strict=True):
            key = unit = code = None
            if values and label is not None and None not in values:
                x = np.asarray(values, np.float64)
                largest = np.abs(x).max()
                if np.isfinite(x).all() and largest > 0:
                    x = x / largest
                    x = x / np.sqrt(x @ x) + 0.0
                    unit = x.tobytes()
                    key = int.from_bytes(hashlib.blake2b(f"{label}:".encode() + unit, digest_size=8).digest(), "big", signed=True)
                    sides = _directions(len(x)) @ x > 0
                    code = (sides.reshape(ORDERS, CODE_BITS) @ (1 << np.arange(CODE_BITS)[::-1])).tolist()
            keys.append(key)
            units.append(unit)
            codes.append(code)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(keys, pa.int64()), pa.array(units, pa.binary()),
             pa.array(codes, pa.list_(pa.int64()))], ["vec_id", "label", "node", "unit", "codes"])


def _matrix(units) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def _closest(nodes: np.ndarray, x: np.ndarray, k: int):
    """For each node the k closest of the others: (a, b, cosine) columns."""
    sims = x @ x.T
    np.fill_diagonal(sims, -2)
    k = min(k, len(nodes) - 1)
    best = np.argpartition(-sims, k - 1, axis=1)[:, :k]
    rows = np.repeat(np.arange(len(nodes)), k)
    return nodes[rows], nodes[best.ravel()], sims[rows, best.ravel()]


def _links(found) -> pa.RecordBatch:
    a, b, sim = (np.concatenate(c) for c in zip(*found, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(sim)], ["a", "b", "sim"])


LINKS = "a bigint, b bigint, sim double"


def _leaves(batches, k: int):
    """Compare nodes that stand close together in one of the orders."""
    for batch in batches:
        columns = batch.to_pydict()
        places = list(zip(columns["turn"], columns["label"], map(len, columns["unit"]), strict=True))
        found, at = [], 0
        while at < len(places):
            end = at + 1
            while end < len(places) and end < at + LEAF and places[end] == places[at]:
                end += 1
            if end > at + 1:
                found.append(_closest(np.array(columns["node"][at:end]), _matrix(columns["unit"][at:end]), k))
            at = end
        if found:
            yield _links(found)


def _meetings(batches, k: int):
    """Compare the nodes that meet at one node."""
    for batch in batches:
        found = []
        for members in batch.column("members").to_pylist():
            if len(members) > 1:
                found.append(_closest(np.array([m["node"] for m in members]), _matrix([m["unit"] for m in members]), k))
        if found:
            yield _links(found)


def _nearest(links: DataFrame, k: int, by: str = "a") -> DataFrame:
    other = "b" if by == "a" else "a"
    return (links.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY {by} ORDER BY sim DESC, {other})"))
            .where(F.col("rank") <= k).drop("rank"))


def _round(lists: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """One round of NN-descent: neighbours of neighbours, in both directions, meet."""
    meet = (lists.select(F.col("a").alias("at"), F.col("b").alias("node"))
            .unionByName(_nearest(lists, k, "b").select(F.col("b").alias("at"), F.col("a").alias("node")))
            .unionByName(lists.select(F.col("a").alias("at"), F.col("a").alias("node"))).distinct())
    members = (meet.join(nodes.select("node", "unit"), "node").groupBy("at")
               .agg(F.collect_list(F.struct("node", "unit")).alias("members")).select("members"))
    found = members.mapInArrow(partial(_meetings, k=k), LINKS).unionByName(lists)
    return _nearest(found.groupBy("a", "b").agg(F.max("sim").alias("sim")), k)


def _search(batches, sample: list, cosine: float):
    """Brute force: links of the sampled nodes among all nodes."""
    asked = {}
    for node, label, unit in sample:
        asked.setdefault((label, len(unit)), []).append((node, unit))
    asked = {k: (np.array([n for n, _ in v]), _matrix([u for _, u in v])) for k, v in asked.items()}
    for batch in batches:
        rows, found = {}, []
        for node, label, unit in zip(*(batch.column(c).to_pylist() for c in ("node", "label", "unit")), strict=True):
            rows.setdefault((label, len(unit)), []).append((node, unit))
        for key, own in rows.items():
            if key in asked:
                ids, x = asked[key]
                sims = x @ _matrix([u for _, u in own]).T
                i, j = np.nonzero(sims >= cosine)
                other = np.array([n for n, _ in own])[j]
                keep = ids[i] != other
                found.append((ids[i][keep], other[keep], sims[i, j][keep]))
        if found:
            yield _links(found)


def recall(truth: DataFrame, groups: DataFrame) -> float:
    """The share of the audited links that lie within ``groups``, each linked group counting once.

    A node's own share weighs one part in the size of its neighbourhood: the nodes of a group
    weigh as much together as those of a pair.
    """
    of = groups.select(F.col("node").alias("a"), F.col("component").alias("of_a"))
    to = groups.select(F.col("node").alias("b"), F.col("component").alias("of_b"))
    own = (truth.join(of, "a", "left").join(to, "b", "left").groupBy("a")
           .agg(F.expr("count_if(of_a = of_b)").alias("known"), F.count("*").alias("there")))
    weight = 1 / (F.col("there") + 1)
    found = own.agg(F.sum(weight * F.col("known") / F.col("there")) / F.sum(weight)).first()[0]
    return 1.0 if found is None else found


def _block_links(batches, cosine: float):
    """Links between the nodes of two blocks: enough of them to connect all that are connected."""
    for batch in batches:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for members in batch.column("members"):
            nodes = members.values.field("node").to_numpy()
            x = _matrix(members.values.field("unit").to_pylist())
            new = np.ones(len(nodes), bool)
            linked = x @ x.T >= cosine
            for start in range(len(nodes)):
                todo = [start] if new[start] else []
                new[start] = False
                while todo:
                    at = todo.pop()
                    reached = np.flatnonzero(linked[at] & new)
                    new[reached] = False
                    todo += reached.tolist()
                    found.append((np.full(len(reached), nodes[at]), nodes[reached]))
        a, b = (np.concatenate(c) for c in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def label_groups(nodes: DataFrame, cosine: float) -> DataFrame:
    """``node, component``: linked groups from comparing all nodes of one label and length, in blocks."""
    kind = ["label", "length"]
    nodes = nodes.select("node", "label", "unit", F.length("unit").alias("length"))
    sizes = nodes.groupBy(kind).agg(F.ceil(F.count("*") / LABEL_BLOCK).alias("blocks"))
    pairs = (nodes.join(sizes, kind).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .groupBy(*kind, F.least("block", "other"), F.greatest("block", "other"))
             .agg(F.collect_list(F.struct("node", "unit")).alias("members")))
    return components(pairs.select("members").mapInArrow(partial(_block_links, cosine=cosine), "a bigint, b bigint"))


def linked_groups(lists: DataFrame, nodes: DataFrame, truth: DataFrame, cosine: float) -> DataFrame:
    """``node, component``: rounds of NN-descent until an audit is passed, or all nodes compared if that is less work."""
    k = NEIGHBOURS
    size = F.col("count").cast("double")
    total, blocked = nodes.groupBy("label", F.length("unit")).count().agg(
        F.sum(size), F.sum(size * F.ceil(size / LABEL_BLOCK))).first()
    while True:
        lists = written(_round(lists, nodes, k), "neighbours")
        groups = components(lists.where(F.col("sim") >= cosine).select("a", "b"))
        if recall(truth, groups) >= RECALL:
            return groups
        k *= 2
        if blocked <= 2 * k * total:  # a node meets about 2 k others in a round
            return label_groups(nodes, cosine)


def _counts(batches, cosine: float):
    """Links of each node within a block or between two blocks of its group."""
    for batch in batches:
        nodes, counts = [], []
        for i, j, members in zip(*(batch.column(c).to_pylist() for c in ("i", "j", "members")), strict=True):
            own = [m for m in members if m["block"] == i]
            other = own if i == j else [m for m in members if m["block"] == j]
            if not own or not other:
                continue
            hit = _matrix([m["unit"] for m in own]) @ _matrix([m["unit"] for m in other]).T >= cosine
            if i == j:
                np.fill_diagonal(hit, False)
            nodes += [m["node"] for m in own]
            counts += (hit @ np.array([m["copies"] for m in other])).tolist()
            if i != j:
                nodes += [m["node"] for m in other]
                counts += (np.array([m["copies"] for m in own]) @ hit).tolist()
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(counts, pa.int64())], ["node", "links"])


def linked_vectors(vectors: DataFrame, cosine: float) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: vectors of one label linked at ``cosine`` or more.

    n_links counts the other vectors linked directly, copies included;
    component_id is the smallest vec_id reachable by links and kept marks that
    vector. A row whose label or vector is null, or whose vector is empty, zero or
    holds a null or a non-finite value, has no links and stays by itself. Vectors of
    different lengths never link. Every input row gives one row; other columns are ignored.
    """
    rows = written(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
                                  "embedding")
                   .mapInArrow(_nodes, "vec_id bigint, label string, node bigint, unit binary, codes array<bigint>"), "vectors")
    nodes = written(rows.where("node IS NOT NULL").groupBy("node")
                    .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("label").alias("label"),
                         F.first("unit").alias("unit"), F.first("codes").alias("codes")), "nodes")

    k = NEIGHBOURS
    orders = nodes.select("node", "label", "unit", F.posexplode("codes").alias("turn", "code"))
    order = ["turn", "label", F.length("unit"), "code", "node"]
    lists = written(_nearest(
        orders.repartitionByRange(*order).sortWithinPartitions(*order).select("turn", "label", "unit", "node")
        .mapInArrow(partial(_leaves, k=k), LINKS).groupBy("a", "b").agg(F.max("sim").alias("sim")), k), "neighbours")
    sample = [tuple(r) for r in nodes.select("node", "label", "unit").orderBy(F.xxhash64("node")).limit(AUDITED).collect()]
    truth = written(nodes.select("node", "label", "unit")
                    .mapInArrow(partial(_search, sample=sample, cosine=cosine), LINKS), "audit")
    groups = linked_groups(lists, nodes, truth, cosine)

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = (groups.join(sizes, "component").join(nodes, "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
               .groupBy("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
               .agg(F.collect_list(F.struct("node", "block", "copies", "unit")).alias("members")))
    counts = (members.select("i", "j", "members").mapInArrow(partial(_counts, cosine=cosine), "node bigint, links bigint")
              .groupBy("node").agg(F.sum("links").alias("links")))
    named = groups.join(nodes.select("node", "first_id"), "node")
    named = named.join(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    found = written(nodes.select("node", "copies", "first_id").join(named.select("node", "component_id"), "node", "left")
                    .join(counts, "node", "left")
                    .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component_id", "first_id").alias("component_id")), "links")
    return (rows.select("vec_id", "node").join(found, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_equal_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of a folder's embeddings linked at a cosine of 0.93."""
    return linked_vectors(table(spark, tables_dir, "embeddings"), cosine=0.93)
