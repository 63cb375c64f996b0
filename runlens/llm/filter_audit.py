"""How text filters interact: what each removes, alone and after the others, in every order.

A table-driven transducer reads each text once, byte by byte of its UTF-8: the state is whether a
word is open, and each step of the machine says what to count. The words it closes go into a
hash table that compares their bytes, which gives the distinct ones. From then on a document is five yes-or-no
answers, and all that is counted are documents per part and combination of answers.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.tables import table

# Kinds of bytes, and what one byte of each kind adds to (capitals, code points, symbols).
GAP, CAPITAL, SYMBOL, CONTINUATION, OTHER = range(5)
ADDS = np.array([[0, 1, 0], [1, 1, 0], [0, 1, 1], [0, 0, 0], [0, 1, 0]])
KIND = np.full(256, OTHER, np.uint8)
KIND[[0x20, *range(0x09, 0x0E)]] = GAP
KIND[ord("A"):ord("Z") + 1] = CAPITAL
KIND[list(b"#$%&*|")] = SYMBOL
KIND[0x80:0xC0] = CONTINUATION
# The machine's states, and the state each kind of byte leads to.
OUTSIDE, INSIDE = 0, 1
NEXT = np.array([OUTSIDE, INSIDE, INSIDE, INSIDE, INSIDE], np.uint8)
# A step is its state before and the kind of byte: the table says where words open and close.
OPENS = np.array([state == OUTSIDE and NEXT[kind] == INSIDE for state in (OUTSIDE, INSIDE) for kind in range(5)])
CLOSES = np.array([state == INSIDE and NEXT[kind] == OUTSIDE for state in (OUTSIDE, INSIDE) for kind in range(5)])

MEASURES = "words bigint, distinct_words bigint, capitals bigint, code_points bigint, symbols bigint, text_hash binary"


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """(words, distinct words, capitals, code points, symbols) of a text."""
    kinds = KIND[np.frombuffer(text, np.uint8)]
    steps = kinds.copy()
    steps[1:] += 5 * NEXT[kinds[:-1]]
    capitals, code_points, symbols = np.bincount(steps, minlength=10).reshape(2, 5).sum(0) @ ADDS
    starts, ends = np.flatnonzero(OPENS[steps]).tolist(), np.flatnonzero(CLOSES[steps]).tolist()
    if len(ends) < len(starts):  # the text ends inside a word
        ends.append(len(text))
    return len(starts), len({text[a:b] for a, b in zip(starts, ends, strict=True)}), int(capitals), int(code_points), int(symbols)


def _measured(batches):
    for batch in batches:
        rows = []
        for text in batch.column("_text"):
            text = text.as_py() or b""
            rows.append((*measure(text), hashlib.blake2b(text, digest_size=16).digest()))
        found = [pa.array(c, pa.binary() if i == 5 else pa.int64()) for i, c in enumerate(zip(*rows))] if rows else [
            pa.array([], pa.binary() if i == 5 else pa.int64()) for i in range(6)]
        kept = [c for c in batch.schema.names if c != "_text"]
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + found, [*kept, *(m.split()[0] for m in MEASURES.split(", "))])


def text_measures(documents: DataFrame, **keep: Column) -> DataFrame:
    """The ``keep`` columns and the measures of every whole text, one row per document; a null text is empty."""
    kept = documents.select(*[c.alias(name) for name, c in keep.items()], F.col("text").cast("binary").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_text")
    return kept.mapInArrow(_measured, f"{schema}, {MEASURES}")


def repeats_an_earlier_text(measured: DataFrame, *same: str) -> DataFrame:
    """Rows with equal ``same`` columns counted (``docs``), and of them those whose text no smaller doc_id has (``first``).

    Counting comes before grouping by text, so that thousands of copies of one text are a few rows. Rows without
    a doc_id come after all others; rows that repeat one id and text are as early as each other.
    """
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"))
    per_id = measured.groupBy("doc_id", "text_hash", *same).agg(F.count("*").alias("n"))
    per_kind = per_id.groupBy("text_hash", *same).agg(
        F.sum("n").alias("docs"), F.min(F.struct(order.alias("id"), "n")).alias("least"))
    first = per_kind.groupBy("text_hash").agg(F.min("least.id").alias("first_id"))
    return per_kind.join(first, "text_hash").select(
        *same, "docs", F.when(F.col("least.id") == F.col("first_id"), F.col("least.n")).otherwise(0).alias("first"))


def interactions(counted: DataFrame, filters: str) -> DataFrame:
    """Per part, order of the filters and step: what the filter of that step removes.

    ``counted`` has ``part``, ``fails`` (bit i set: the i-th filter rejects the documents) and the
    numbers of documents ``docs``, ``good`` and ``toxic``. What a step does depends only on its filter
    and the set of filters before it, so sums are made per such pair and then given to every order that has it.
    """
    spark, places = counted.sparkSession, range(len(filters))
    orders = list(itertools.permutations(places))
    steps = spark.createDataFrame(
        [("".join(filters[i] for i in o), k + 1, 1 << o[k], sum(1 << i for i in o[:k])) for o in orders for k in places],
        "filter_order string, step int, own int, before int")
    pairs = F.array(*[F.struct(F.lit(1 << i).alias("own"), F.lit(before).alias("before"))
                      for i in places for before in range(1 << len(filters)) if not before >> i & 1])
    fails, own, before = F.col("fails"), F.col("own"), F.col("before")
    hit, earlier = fails.bitwiseAND(own) != 0, fails.bitwiseAND(before) != 0

    def total(condition: Column, what: str = "docs") -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0))

    # A document that fails m filters meets each of them first in one of m orders.
    share = F.expr(f"docs * {len(orders)} div bit_count(fails)")
    sums = counted.select("part", "fails", "docs", "good", "toxic", F.inline(pairs)).groupBy("part", "own", "before").agg(
        total(~hit & ~earlier).alias("kept"), total(hit & ~earlier).alias("removed"), total(hit & earlier).alias("redundant"),
        total(fails == own).alias("unique_fails"), total(hit & ~earlier, "good").alias("good_lost"),
        total(hit & ~earlier, "toxic").alias("toxic_lost"),
        F.sum(F.when(hit, share).otherwise(0)).alias("shapley"))
    return sums.join(F.broadcast(steps), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


# A: too few words; B: too many repeated ones; C: too many capitals; D: a symbol of markup or code; E: an earlier text again.
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 50, 65, 5


def audited(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of five filters (A to E, see above) within each source, good and toxic documents lost included.

    A null source counts as an empty one, a null text as empty. A document with several labels is good or toxic if one of
    them says so. Every part has all orders and steps; an empty table has no parts. Other columns are ignored.
    """
    measured = text_measures(documents, doc_id=F.col("doc_id").cast("bigint"), part=F.coalesce("source", F.lit("")))
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    fails = [F.col("words") < MIN_WORDS, F.col("distinct_words") * 100 < F.col("words") * MIN_DISTINCT_PERCENT,
             F.col("capitals") * 100 > F.col("code_points") * MAX_CAPITALS_PERCENT, F.col("symbols") > 0]
    judged = measured.select("doc_id", "part", "text_hash", sum(f.cast("int") * (1 << i) for i, f in enumerate(fails)).alias("own_fails"))
    judged = judged.join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    groups = repeats_an_earlier_text(judged, "part", "own_fails", "good", "toxic")
    split = groups.select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("own_fails").alias("fails"), F.col("first").alias("docs")),
        F.struct((F.col("own_fails") + 16).alias("fails"), (F.col("docs") - F.col("first")).alias("docs")))))
    counted = split.groupBy("part", "fails").agg(
        F.sum("docs").alias("docs"), F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"))
    return interactions(counted, "ABCDE")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filter audit of a folder's documents, by source."""
    return audited(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


# The same audit as DuckDB SQL, with the tables registered as views under their names.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
judged AS (
  SELECT t.part, len(words) < 50 AS a, 100 * list_unique(words) < 65 * len(words) AS b,
         100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) AS c, regexp_matches(text, '[#$%&*|]') AS d,
         t.doc_id > min(t.doc_id) OVER (PARTITION BY text) AS e,
         coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
  FROM texts t LEFT JOIN labels l ON l.doc_id = t.doc_id),
fails AS (
  SELECT part, good, toxic, concat(if(a, 'A', ''), if(b, 'B', ''), if(c, 'C', ''), if(d, 'D', ''), if(e, 'E', '')) AS failed,
         count(*) AS docs FROM judged GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT filter_order, unnest(range(1, 6)) AS step FROM orders),
cases AS (
  SELECT *, filter_order[step] AS own, contains(failed, filter_order[step]) AS hit,
         len(list_filter(string_split(failed, ''), lambda f: f <> '' AND contains(filter_order[:step - 1], f))) > 0 AS earlier
  FROM fails, steps),
found AS (
  SELECT part, filter_order, step, own, sum(docs) FILTER (NOT hit AND NOT earlier) AS kept, sum(docs) FILTER (hit AND NOT earlier) AS removed,
         sum(docs) FILTER (hit AND earlier) AS redundant, sum(docs) FILTER (failed = own) AS unique_fails,
         sum(docs) FILTER (hit AND NOT earlier AND good) AS good_lost, sum(docs) FILTER (hit AND NOT earlier AND toxic) AS toxic_lost
  FROM cases GROUP BY ALL)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, CAST(coalesce(kept, 0) AS BIGINT) AS kept, CAST(coalesce(removed, 0) AS BIGINT) AS removed,
       CAST(coalesce(redundant, 0) AS BIGINT) AS redundant, CAST(coalesce(unique_fails, 0) AS BIGINT) AS unique_fails,
       CAST(coalesce(good_lost, 0) AS BIGINT) AS good_lost, CAST(coalesce(toxic_lost, 0) AS BIGINT) AS toxic_lost,
       CAST(coalesce(sum(removed) OVER (PARTITION BY part, own), 0) AS BIGINT) AS shapley
FROM found
"""
