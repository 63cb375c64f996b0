"""Mixing sources to target weights within a token budget.

The corpus is a tree: domains, their languages, the sources of each. The budget
flows from the top by weight. What a branch cannot use, even when its documents are repeated
for the allowed number of epochs, goes to its siblings in proportion to their weights, and
only what a whole branch cannot use goes to the branches next to it. Each source then gives
whole epochs and, for the rest, the first documents of a seeded order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.tables import table, written

LEVELS = ["domain", "lang", "source"]
# The seeded order is summed up in so many steps; documents are looked at one by one only where a prefix ends.
STEP_BITS = 12


def order_key(seed: int) -> Column:
    """A document's place in the seeded order of its source."""
    return F.xxhash64("row.doc_id", F.lit(seed))


def _word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("bigint")


def _weight(weights: dict[str, float], value: Column) -> Column:
    """The weight of a value, 1 for those not named."""
    if not weights:
        return F.lit(1.0)
    named = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
    return F.coalesce(F.try_element_at(named, value), F.lit(1.0)).cast("double")


def shared_out(children: DataFrame, parents: list[str], child: str) -> DataFrame:
    """``children`` with a budget each, out of ``of_parent``: by weight, but none above its room.

    The common rate at which budget is given per weight is the largest that any child would see if all
    children with less room per weight were full.
    """
    within = f"PARTITION BY {', '.join(parents) or '1'}"
    order = f"{within} ORDER BY room / weight, {child} ROWS BETWEEN"
    return (children.where("weight > 0")
            .withColumn("rate", F.expr(f"(of_parent - coalesce(sum(room) OVER ({order} UNBOUNDED PRECEDING AND 1 PRECEDING), 0))"
                                       f" / sum(weight) OVER ({order} CURRENT ROW AND UNBOUNDED FOLLOWING)"))
            .withColumn("rate", F.expr(f"max(rate) OVER ({within})"))
            .withColumn("budget", F.greatest(F.lit(0.0), F.least(F.col("room"), F.col("rate") * F.col("weight"))))
            .drop("rate"))


def source_budgets(supplies: DataFrame, weights: dict[str, dict[str, float]], share: float, epochs: int) -> DataFrame:
    """``domain, lang, source, tokens, budget``; supplies has the tokens of every source."""
    total = float((supplies.agg(F.sum("tokens")).first()[0] or 0) * share)
    # What a weight of 0 shuts out is no room of the levels above it.
    usable = reduce(Column.__and__, [_weight(weights.get(level, {}), F.col(level)) > 0 for level in LEVELS])
    supplies = supplies.withColumn("usable", F.when(usable, F.col("tokens")).otherwise(0))
    budgets = None
    for depth, level in enumerate(LEVELS):
        above, own = LEVELS[:depth], LEVELS[:depth + 1]
        children = supplies.groupBy(*own).agg(F.sum("tokens").alias("tokens"), (F.sum("usable") * float(epochs)).alias("room"))
        children = children.join(budgets, above) if above else children.withColumn("of_parent", F.lit(total))
        budgets = shared_out(children.withColumn("weight", _weight(weights.get(level, {}), F.col(level))), above, level)
        budgets = budgets.select(*own, "tokens", F.col("budget").alias("of_parent"))
        if depth < 2:
            budgets = budgets.drop("tokens")
    return budgets.withColumnRenamed("of_parent", "budget")


def with_branches(documents: DataFrame, domain: Column) -> DataFrame:
    """Every document as one column ``row``, and its ``branch``; null parts count as 'unknown'."""
    unknown = F.lit("unknown")
    return documents.select(F.struct("*").alias("row"), F.struct(
        F.coalesce(domain.cast("string"), unknown).alias("domain"), F.coalesce(F.col("lang").cast("string"), unknown).alias("lang"),
        F.coalesce(F.col("source").cast("string"), unknown).alias("source")).alias("branch"))


def cuts(documents: DataFrame, domain: Column, weights: dict[str, dict[str, float]], share: float, epochs: int,
         seed: int) -> DataFrame:
    """``domain, lang, source, passes, last_key``: whole epochs of a source, and where its prefix ends."""
    rows = written(with_branches(documents, domain).select("branch.*", order_key(seed).alias("key"), _word_count(F.col("row.text")).alias("tokens")),
                   "token-counts").withColumn("step", F.shiftright("key", 64 - STEP_BITS))
    steps = written(rows.groupBy(*LEVELS, "step").agg(F.sum("tokens").alias("tokens")), "token-steps")
    budgets = source_budgets(steps.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), weights, share, epochs)
    budgets = written(budgets.select(*LEVELS, F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                                     .otherwise(0).cast("int").alias("passes"), "tokens", "budget")
                      .withColumn("rest", F.col("budget") - F.col("passes") * F.col("tokens"))
                      .drop("tokens", "budget"), "budgets")
    ends = (steps.withColumn("until", F.expr("sum(tokens) OVER (PARTITION BY domain, lang, source ORDER BY step)"))
            .join(budgets, LEVELS).where("until > rest")
            .groupBy(*LEVELS, "rest").agg(F.min_by(F.struct("step", (F.col("until") - F.col("tokens")).alias("before")), "step").alias("end"))
            .select(*LEVELS, F.col("end.step").alias("step"), (F.col("rest") - F.col("end.before")).alias("rest")))
    last = (rows.join(ends, [*LEVELS, "step"])
            .withColumn("until", F.expr("sum(tokens) OVER (PARTITION BY domain, lang, source ORDER BY key)"))
            .where("until <= rest").groupBy(*LEVELS).agg(F.max("key").alias("last_key")))
    first = F.shiftleft(F.col("step"), 64 - STEP_BITS) - 1  # nothing of the last step fits
    return written(budgets.select(*LEVELS, "passes").join(ends.select(*LEVELS, "step"), LEVELS, "left").join(last, LEVELS, "left")
                   .select(*LEVELS, "passes", F.coalesce("last_key", F.when(F.col("step") > -(1 << STEP_BITS - 1), first))
                           .alias("last_key")), "cuts")


def mixed(documents: DataFrame, domain: Column, weights: dict[str, dict[str, float]], share: float = 1.0, epochs: int = 4,
          seed: int = 0, copies: str = "copies") -> DataFrame:
    """The documents chosen, with all their columns and ``copies``, the times each is to be used.

    A document's own column of that name is left out; ``copies`` may give another name.

    The budget is ``share`` of all words. ``weights`` names the relative weight of values of domain, lang and
    source; others weigh 1. Null languages and sources are sources of their own, 'unknown'; null texts have no
    words and are chosen with the documents around them. Documents with equal ids are chosen together. An empty table
    gives none.
    """
    found = cuts(documents, domain, weights, share, epochs, seed)
    chosen = found.select(F.struct(*LEVELS).alias("branch"), "passes", "last_key")
    times = F.col("passes") + F.coalesce(order_key(seed) <= F.col("last_key"), F.lit(False)).cast("int")
    return (with_branches(documents, domain).join(chosen, "branch").withColumn("times", times).where("times > 0")
            .select(*[F.col(f"row.`{c}`") for c in documents.columns if c.lower() != copies.lower()], F.col("times").alias(copies)))


# Sources by domain, and the weights of the training mix.
DOMAINS = {"reference": [f"src{i}" for i in range(15, 20)], "books": [f"src{i}" for i in range(10, 15)]}
WEIGHTS = {"domain": {"web": 2.0, "books": 1.5, "reference": 1.0}, "lang": {"en": 3.0}}


def source_domain() -> Column:
    """The domain of a document's source: web unless it is named."""
    out = F.when(F.lit(False), F.lit(""))
    for name, sources in DOMAINS.items():
        out = out.when(F.col("source").isin(sources), name)
    return out.otherwise("web")


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a folder that make up the training mix, with the times each is used."""
    return (mixed(table(spark, tables_dir, "documents"), source_domain(), WEIGHTS)
            .select("doc_id", source_domain().alias("domain"), "lang", "source", "copies"))
