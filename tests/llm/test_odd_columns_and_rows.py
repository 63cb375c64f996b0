"""Clashing columns, weights of 0, rows without an id and repeated rows; all texts are made up."""

import itertools
import random

import corpus_pipeline
from pyspark.sql import functions as F

from runlens.llm import disclosure, mixing, ngram_join, quality, repeats


def _prose(rng, n):
    return " ".join(f"{rng.choice(['the', 'old', 'river', 'runs', 'past', 'many', 'quiet', 'towns'])}{rng.randrange(40)}" for _ in range(n))


def test_accepted_documents_keep_a_score_of_their_own(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, "The river runs. " + _prose(rng, 80) + ".", f"own {i}") for i in range(40)], "doc_id bigint, text string, score string")
    kept = quality.accepted(docs)
    assert kept.columns == docs.columns and {(r.doc_id, r.score) for r in kept.collect()} <= {(i, f"own {i}") for i in range(40)}


def test_mix_gives_the_budget_of_shut_out_sources_to_others(spark):
    """Half of the web domain weighs nothing: the other half and the books fill the budget."""
    rows = [(i, "ten words " * 5, "en" if i % 2 else "xx", f"s{i % 4 // 2}", "own", i, "p") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, copies string, passes int, branch string")
    domain = F.when(F.col("source") == "s0", "web").otherwise("books")
    found = mixing.mixed(docs, domain, {"domain": {"web": 9.0}, "lang": {"xx": 0.0}}, share=0.45, epochs=1)
    assert found.columns == ["doc_id", "text", "lang", "source", "passes", "branch", "copies"]
    chosen = found.collect()
    assert {r.lang for r in chosen} == {"en"} and 176 <= len(chosen) <= 180
    named = mixing.mixed(docs, domain, {}, share=0.5, epochs=1, copies="times")
    assert named.columns == [*docs.columns, "times"] and {r.copies for r in named.collect()} == {"own"}


def test_repeats_in_rows_without_an_id_go(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    docs = spark.createDataFrame([(None, f"end {passage}"), (5, f"start {passage}"), (None, "short")], "doc_id bigint, text string")
    found = {(r.doc_id, r.n_words): r.n_removed for r in repeats.without_repeats(docs).collect()}
    assert found == {(5, 26): 0, (None, 26): 25, (None, 1): 0}


def test_sets_half_alike_meet_at_a_low_percentage(spark):
    rng, sets = random.Random(3), {}
    base = [f"w{i}" for i in range(90)]
    for i in range(30):
        start = rng.randrange(30)
        sets[i] = base[start:start + rng.randint(40, 60)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in sets.items()], "doc_id bigint, text string")
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if 100 * len({*sets[a]} & {*sets[b]}) >= 50 * len({*sets[a]} | {*sets[b]}):
                group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in ngram_join.similar_sets(docs, n=1, percent=50).collect()} == group


def test_a_words_mark_does_not_depend_on_unrelated_documents(spark):
    texts = [f"ask zorbin for it at z{i % 2}@example.org today" for i in range(4)] + ["ask for it today"] * 9
    alone = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    more = alone.unionByName(spark.range(100, 900).select(F.col("id").alias("doc_id"), F.concat(F.lit("other things "), "id").alias("text")))
    marks = [{r.doc_id: r.spans for r in disclosure.disclosures(docs).where("doc_id < 100").collect()} for docs in (alone, more)]
    assert marks[0] == marks[1] and all(":" not in spans or spans.count(",") == 0 for spans in marks[0].values())


def test_pipeline_keeps_exactly_one_row_of_each_group(spark):
    rng = random.Random(4)
    text, other = _prose(rng, 60), _prose(rng, 60)
    near = text.replace(text.split()[30], "changed", 1)
    rows = [(1, text, "a"), (1, text, "a"), (None, text, "b"), (None, near, None), (2, near, "c"), (2, other, "c"), (3, None, "d"), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, place string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == 4 and {(2, other), (3, None), (4, "")} < set(found) and sum(t in (text, near) for _, t in found) == 1
