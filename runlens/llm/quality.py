"""A quality score learned without labelled texts.

Simple labellers look at one trait of a text each and vote good, bad or nothing; they
overlap and err. Expectation-maximisation estimates from the votes on all documents how
reliable each one is. The votes then give every text a probability of being good, and a linear
scorer on hashed patterns of characters learns to predict it. The scorer judges every
text as a whole, also where no labeller votes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.linear import fit, sigmoid
from runlens.llm.tables import free_name, table, written
from runlens.llm.words import mix, ngrams, word_hashes

# Documents the scorer is fitted on, in the order of a hash of their id; hashed pattern slots.
FITTED_ON, SLOTS = 8000, 1024
# Only texts that are clearly junk are turned away: short ones show too little to score high.
ACCEPT = 0.1

# Classes of bytes: lower case, upper case, digit, space, beyond ASCII, stops, other signs.
_CLASS = np.full(256, 6, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 4
_CLASS[[32, *range(9, 14)]] = 3
_CLASS[list(b".,;:?'\"()-")] = 5

# A trait and the limits of its votes: good up to the first, bad from the second on.
LABELLERS = {
    "capitals among letters": (0.2, 0.5),
    "signs among characters": (0.02, 0.06),
    "signs at the ends of words": (0.05, 0.3),
    "words like the one before": (0.05, 0.2),
    "repeated three-word runs": (0.15, 0.4),
    "digits among characters": (0.1, 0.3),
}


def traits(text: bytes) -> list[float | None]:
    """The traits of a text, as LABELLERS lists them; None where it is too short to tell."""
    kinds = _CLASS[np.frombuffer(text, np.uint8)]
    counts = np.bincount(kinds, minlength=7)
    words = word_hashes(text, lower=True)
    letters, size, n = counts[0] + counts[1], max(len(text), 1), len(words)
    ends = (kinds[:-1] == 6) & (kinds[1:] == 3)
    runs = ngrams(words, 3)
    return [counts[1] / letters if letters >= 20 else None, counts[6] / size if size >= 20 else None,
            ends.sum() / n if n >= 5 else None, (words[1:] == words[:-1]).mean() if n >= 5 else None,
            1 - len(np.unique(runs)) / len(runs) if len(runs) >= 10 else None, counts[2] / size if size >= 20 else None]


def votes(text: bytes | None) -> str:
    """One of + (good), - (bad) and 0 (no vote) per labeller."""
    found = zip(traits(text or b""), LABELLERS.values(), strict=True)
    return "".join("0" if x is None else "+" if x <= good else "-" if x >= bad else "0" for x, (good, bad) in found)


def patterns(text: bytes | None) -> np.ndarray:
    """Shares of hashed runs of four byte classes, and of repeated words, as one unit vector."""
    kinds = _CLASS[np.frombuffer(text or b"", np.uint8)].astype(np.uint64)
    out = np.bincount((ngrams(kinds, 4) % np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS).astype(np.float32)
    words = word_hashes(text, lower=True)
    runs = ngrams(words, 3)
    out = np.sqrt(out / max(len(kinds), 1))
    out[-1] = 1 - len(np.unique(runs)) / len(runs) if len(runs) else 0
    return out


def reliabilities(counts: dict[str, int], rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """EM over vote patterns: the share of good texts, and P(vote | class) as [class, labeller, vote]."""
    keys = list(counts)
    n = np.array([counts[k] for k in keys], float)
    cast = np.array([["+-0".index(c) for c in k] for k in keys]).reshape(len(keys), len(LABELLERS))
    one_hot = np.eye(3)[cast]
    good = np.clip(0.5 + ((cast == 0).sum(1) - 3 * (cast == 1).sum(1)) / (2 * len(LABELLERS)), 0.05, 0.95)
    for _ in range(rounds):
        of = np.stack([1 - good, good])
        share = ((of * n).sum(1) + 1) / (n.sum() + 2)
        table_ = np.einsum("ck,k,klv->clv", of, n, one_hot) + 0.1
        table_ /= table_.sum(2, keepdims=True)
        before, good = good, posterior(one_hot, share, table_)
        if np.abs(good - before).max() < 1e-6:
            break
    return share, table_


def posterior(one_hot: np.ndarray, share: np.ndarray, given: np.ndarray) -> np.ndarray:
    """The probability of being good for each row of votes."""
    scores = np.log(share)[:, None] + np.einsum("klv,clv->ck", one_hot, np.log(given))
    return sigmoid(scores[1] - scores[0])


def _votes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([votes(t) for t in batch.column("text").to_pylist()], pa.string())], ["votes"])


def _examples(batches):
    for batch in batches:
        texts = batch.column("text").to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([votes(t) for t in texts], pa.string()),
                                          pa.array([patterns(t).tobytes() for t in texts], pa.binary())], ["votes", "x"])


def scorer(documents: DataFrame) -> np.ndarray:
    """The weights of the linear scorer, learned from the documents' own traits."""
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    counts = {r["votes"]: r["count"] for r in texts.select("text").mapInArrow(_votes, "votes string").groupBy("votes").count().collect()}
    if not counts:
        return np.zeros(SLOTS + 1)
    share, given = reliabilities(counts)
    chosen = texts.orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(FITTED_ON)
    rows = (texts.join(F.broadcast(written(chosen.distinct(), "chosen")), "doc_id").select("text")
            .mapInArrow(_examples, "votes string, x binary").limit(2 * FITTED_ON).collect())
    if not rows:
        return np.zeros(SLOTS + 1)
    good = posterior(np.eye(3)[[["+-0".index(c) for c in r["votes"]] for r in rows]], share, given)
    return fit(np.frombuffer(b"".join(r["x"] for r in rows), np.float32).reshape(len(rows), -1), good, ridge=1e-5)


def scored(documents: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """``documents`` with a column ``name``, from 0 (junk) to 1 (good); null texts count as empty."""
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(partial(_scores, weights=weights, name=name), f"{types}, `{name}` double")


def _scores(batches, weights: np.ndarray, name: str):
    for batch in batches:
        text = batch.column("text").cast(pa.binary())
        scores = [float(sigmoid(patterns(t) @ weights[:-1] + weights[-1])) for t in text.to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, name])


def quality_scores(documents: DataFrame) -> DataFrame:
    """``doc_id, score, accepted`` for every row; a null or empty text is scored like any other.

    Rows that repeat are all returned; other columns are ignored.
    """
    return (scored(documents.select("doc_id", "text"), scorer(documents))
            .select("doc_id", "score", (F.col("score") >= ACCEPT).alias("accepted")))


def accepted(documents: DataFrame) -> DataFrame:
    """The documents that the scorer accepts, with all their columns; one named ``score`` is kept as it is."""
    name = free_name(documents, "score")
    return scored(documents, scorer(documents), name).where(F.col(name) >= ACCEPT).select(*documents.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents of a folder."""
    return quality_scores(table(spark, tables_dir, "documents"))
