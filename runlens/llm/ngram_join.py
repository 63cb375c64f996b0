"""Joining documents whose sets of word n-grams overlap (Jaccard), by PartEnum signatures.

Two sets with a Jaccard similarity of at least s differ in at most the share (1 - s)/(1 + s)
of all their elements together. Cut the domain of elements in two, and the same holds in at least
one half. Halving goes on until a part holds so few elements that the share allows one
difference at most. Signatures name each such part as a whole, and as each subset that lacks one element:
similar sets share one for certain, whatever their sizes. No signature stands for an empty part, so sets
without a common element never meet. What shares a signature is then compared as a whole.

Copies of one set are one class from the start. Sets that share signatures are gathered in
groups around centres, and a group's sets are compared in blocks: the sets of a large group of near
copies travel a few times each, never once per pair.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.components import components
from runlens.llm.tables import table, written
from runlens.llm.words import mix, ngrams, word_hashes

# Elements whose signatures are made at a time.
SLICE = 1 << 18
# Similarity to a centre from which on a set needs no other one; elements and sets in a block.
CLOSE, BLOCK, BLOCK_SETS = 0.5, 200_000, 2000


def shingle_set(text: bytes | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct lower-cased ``n``-word shingles; of all words if there are fewer."""
    words = word_hashes(text, lower=True)
    if 0 < len(words) < n:
        return ngrams(words, len(words)) ^ np.uint64(len(words))
    return np.unique(ngrams(words, n))


def _set_key(items: np.ndarray) -> int:
    return int(mix(items * np.uint64(0xA24BAED4963EE407)).sum(dtype=np.uint64).astype(np.int64))


def signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(place of the set, signature)``: sets at least ``percent`` (50 to 99) similar share a signature."""
    # Similar parts differ in one element only if the smaller has at least ``single``, in more only from ``most`` on.
    single, most = -(-percent // (100 - percent)), -(-2 * percent // (100 - percent))
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    value, depth, owners, out = mix(items ^ np.uint64(0xA24BAED4963EE407)), 0, [], []
    while len(items):
        part = items >> np.uint64(64 - depth) if depth else np.zeros(len(items), np.uint64)
        starts = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1]))))
        sizes = np.diff(np.append(starts, len(items)))
        total = np.add.reduceat(value, starts) + mix(np.full(1, depth, np.uint64))
        whole = sizes <= most
        lacking = np.repeat(whole & (sizes > single), sizes)
        owners += [owner[starts[whole]], owner[lacking]]
        out += [mix(total[whole]), mix((np.repeat(total, sizes) - value)[lacking])]
        halved = np.repeat(sizes >= most, sizes)
        items, owner, value, depth = items[halved], owner[halved], value[halved], depth + 1
    return np.concatenate(owners), np.concatenate(out)


def _profiles(batches, n: int):
    for batch in batches:
        sizes, keys = [], []
        for text in batch.column("text").to_pylist():
            items = shingle_set(text, n)
            sizes.append(len(items))
            keys.append(_set_key(items) if len(items) else None)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                          pa.array(keys, pa.int64())], ["doc_id", "n_shingles", "set_key"])


def _signature_rows(batches, n: int, percent: int):
    done, keys, sets = set(), [], []  # a set's copies in the same task add nothing

    def rows():
        owners, sigs = signatures(sets, percent)
        return pa.RecordBatch.from_arrays([pa.array(sigs.view(np.int64)), pa.array(np.array(keys)[owners])], ["sig", "set_key"])

    held = 0
    for batch in batches:
        for text in batch.column("text"):
            items = shingle_set(text.as_py(), n)
            key = _set_key(items) if len(items) else None
            if key is None or key in done:
                continue
            done.add(key)
            keys.append(key)
            sets.append(items)
            held += len(items)
            if held >= SLICE:
                yield rows()
                keys, sets, held = [], [], 0
    if sets:
        yield rows()


def _set_rows(batches, n: int):
    for batch in batches:
        sets = [x for text in batch.column("text").to_pylist() if len(x := shingle_set(text, n))]
        if sets:
            ends = np.cumsum([0, *map(len, sets)])
            items = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(map(_set_key, sets), pa.int64()), items], ["set_key", "items"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all intersections, from a matrix of sets and their elements taken in slices."""
    _, slots = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(slots, kind="stable")
    slots, rows = slots[order], rows[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(slots[-1]) + 1, 4096):
        a, b = np.searchsorted(slots, (first, first + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[rows[a:b], slots[a:b] - first] = 1
        out += part @ part.T
    return out


def _block_links(batches, percent: int):
    """Links between the sets of two blocks: enough of them to connect all that are connected."""
    for batch in batches:
        found = []
        for members in batch.column("members"):
            keys = members.values.field("set_key").to_numpy()
            items = members.values.field("items")
            sets = np.split(items.flatten().to_numpy(), np.cumsum(items.value_lengths().to_numpy())[:-1])
            sizes, both = np.array([len(x) for x in sets]), overlaps(sets)
            linked = 100 * both >= percent * (sizes[:, None] + sizes[None] - both)
            new = np.ones(len(sets), bool)
            for start in range(len(sets)):
                todo = [start] if new[start] else []
                new[start] = False
                while todo:
                    at = todo.pop()
                    reached = np.flatnonzero(linked[at] & new)
                    new[reached] = False
                    todo += reached.tolist()
                    found += [(keys[at], keys[i]) for i in reached]
        a, b = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def candidate_groups(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``set_key, component``: any two similar sets that share a signature are together in at least one group.

    Of the sets with one signature, the first is the centre. Those that are not even half similar to it
    get a centre of their own in the next round. One that is nearly so stays with the centre too: by the triangle
    inequality of the Jaccard distance, what is similar to a close member is not far from the centre.
    When a round no longer halves what is left, the sets left under one signature are a group as they are.
    """
    # The upper half of each hash is enough here: a chance match moves a similarity far less than the margin.
    short = F.transform("items", lambda x: F.shiftright(x, 33).cast("int"))
    a = sets.select(F.col("set_key").alias("a"), short.alias("of_a"))
    b = sets.select(F.col("set_key").alias("b"), short.alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    centre = F.expr("first(set_key) OVER (PARTITION BY sig ORDER BY xxhash64(set_key), set_key)")
    # What is similar to a set close to the centre is at least this similar to the centre, less a margin for chance matches.
    nearly = min(CLOSE - 0.25, CLOSE + percent / 100 - 1 - 0.02)
    links, left, before = None, shared.count(), None
    while before is None or 0 < 2 * left <= before:
        starred = shared.select("sig", F.col("set_key").alias("b"), centre.alias("a")).where("a <> b")
        near = written(starred.select("a", "b").distinct().join(a, "a").join(b, "b").withColumn("both", both)
                       .select("a", "b", (F.col("both") / (F.size("of_a") + F.size("of_b") - F.col("both"))).alias("similarity")), "stars")
        close = near.where(f"similarity >= {nearly}").select("a", "b")
        links = links.unionByName(close) if links else close
        apart = starred.join(near.where(f"similarity < {CLOSE}"), ["a", "b"]).select("sig", F.col("b").alias("set_key"))
        # Equal groups under several signatures have one name.
        names = (apart.groupBy("sig").agg(F.count("*").alias("n"), F.sum(F.xxhash64("set_key").cast("decimal(38,0)")).alias("sum"))
                 .where("n > 1").select("sig", F.xxhash64("n", "sum").alias("component")))
        shared = written(apart.join(names, "sig"), "apart")
        before, left = left, shared.count()
    return (components(links).withColumnRenamed("node", "set_key")
            .unionByName(shared.select("set_key", "component").distinct()))


def in_blocks(members: DataFrame) -> DataFrame:
    """``members``: the sets of each two blocks of a group, from ``component, set_key, items``."""
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.sum(F.size("items")) / BLOCK, F.count("*") / BLOCK_SETS)).alias("blocks"))
    return (members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .groupBy("component", F.least("block", "other"), F.greatest("block", "other"))
            .agg(F.collect_list(F.struct("set_key", "items")).alias("members")).select("members"))


def similar_sets(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents joined by links between similar n-gram sets.

    Two documents link when ``100 * intersection >= percent * union`` over
    their distinct ``n``-word shingles (A-Z in lower case; a shorter text is one shingle).
    component_id is the smallest doc_id a document reaches by links, its own included.
    Null, empty and blank texts have no shingles and link with nothing. Every
    input row gives one row; a row without a doc_id joins only the class of an
    equal set. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    profiles = written(texts.mapInArrow(partial(_profiles, n=n), "doc_id bigint, n_shingles bigint, set_key bigint"),
                       "profiles")
    by_sig = "PARTITION BY sig ORDER BY set_key"
    shared = written(
        texts.mapInArrow(partial(_signature_rows, n=n, percent=percent), "sig bigint, set_key bigint")
        .select("*", F.expr(f"lag(set_key) OVER ({by_sig})").alias("before"),
                F.expr(f"lead(set_key) OVER ({by_sig})").alias("after"))
        .where("before <> set_key OR after <> set_key").select("sig", "set_key").distinct(), "signatures")

    # Whole sets of the candidates alone, each from the first document that has it.
    wanted = (profiles.join(shared.select("set_key").distinct(), "set_key")
              .groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct())
    sets = written(texts.join(wanted, "doc_id").mapInArrow(partial(_set_rows, n=n), "set_key bigint, items array<bigint>")
                   .dropDuplicates(["set_key"]), "sets")

    pairs = in_blocks(candidate_groups(shared, sets, percent).join(sets, "set_key"))
    groups = components(pairs.mapInArrow(partial(_block_links, percent=percent), "a bigint, b bigint"))

    classes = profiles.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    joined = classes.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(smallest, "component").select("set_key", "component_id")
    return (profiles.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of a folder joined by four-word shingles at a Jaccard similarity of 0.85."""
    return similar_sets(table(spark, tables_dir, "documents"), n=4, percent=85)
