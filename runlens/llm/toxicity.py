"""Toxicity of texts, also of words written to slip past a filter.

Writers hide words: 1d10t, i d i o t, idiooot, iidiot. Each written sign is taken as the noisy form of a letter
it may stand for, or of none. A character language model counted on all documents
says which letters are likely to follow each other, and Viterbi decoding picks
the likeliest word. A linear scorer on the words' beginnings, learned from labelled
documents, then judges the restored text.
"""

from __future__ import annotations

import functools
import re
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.linear import fit, sigmoid
from runlens.llm.tables import table, written
from runlens.llm.words import mix, powers

# Labelled documents the scorer is fitted on at most, and the word beginnings it keeps.
FITTED_ON, KEPT = 20_000, 1024
TOXIC = 0.7

# Letters a sign may stand for; every sign may also stand for nothing.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
         "|": "il", "+": "t", "*": "aeiou"}
SIGN_COST, DROP_COST, REPEAT_COST = 1.0, 9.0, 2.0
_DECORATION = "!*+|$@#&%.,;:?"
_LETTERS = r"[^\W\d_]"
_SPELLED = re.compile(rf"(?<!\w){_LETTERS}(?:[ ._*-]{_LETTERS}){{3,}}(?!\w)")
# Signs for letters, or a letter twice in a row.
_HIDES = re.compile(rf"[{re.escape(''.join(SIGNS))}]|({_LETTERS})\1")
# What a word can consist of: with marks between its letters, without them, and without signs that are also punctuation.
_RUNS = [re.compile(rf"[\w{re.escape(''.join(SIGNS))}.-]+"), re.compile(r"(?:[^\W_]|[@$!|+*])+"), re.compile(r"(?:[^\W_]|[@$])+")]

# Letters of the language model: 0 is a border, 1 to 26 a to z, 27 any other letter.
_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:] = 27
TRIGRAMS = 28 ** 3
_BLANK = bytes.maketrans(b"\t\n\v\f\r.,;:!?\"'()[]{}<>/\\|#&%$*=+_-~`^", b" " * 36)
LENGTHS = (4, 5, 6, 8, 12, 64)  # bytes of a word's beginning; the last stands for the whole word


def _trigram_counts(batches):
    counts = np.zeros(TRIGRAMS, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            x = _LETTER[np.frombuffer(text or b"", np.uint8)]
            counts += np.bincount(x[:-2] * 784 + x[1:-1] * 28 + x[2:], minlength=TRIGRAMS)
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["trigram", "n"])


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after two others, counted on all texts: at most 28**3 rows."""
    counts = np.zeros(TRIGRAMS)
    rows = texts.select("text").mapInArrow(_trigram_counts, "trigram bigint, n bigint").groupBy("trigram").agg(F.sum("n").alias("n"))
    for r in rows.collect():
        counts[r["trigram"]] = r["n"]
    cube = counts.reshape(28, 28, 28)
    pairs = cube.sum(0) + 1.0
    backed = pairs / pairs.sum(1, keepdims=True)
    return np.log((cube + 5 * backed[None]) / (cube.sum(2, keepdims=True) + 5))


def restore(written_as: str, model: np.ndarray) -> str:
    """The likeliest word behind a hidden one, in lower case."""
    paths = {(0, 0): (0.0, "")}
    for c in written_as.lower():
        if c in SIGNS:
            options = [(x, SIGN_COST) for x in SIGNS[c]] + [("", DROP_COST)]
        elif c.isalpha():
            options = [(c, 0.0)]
        else:
            options = [("", 0.0)]
        following = {}
        for (a, b), (cost, so_far) in paths.items():
            ways = options if not (so_far and c == so_far[-1]) else [*options, ("", REPEAT_COST)]
            for letter, extra in ways:
                if letter:
                    k = ord(letter) - 96 if "a" <= letter <= "z" else 27
                    state, total = (b, k), cost + extra - model[a, b, k]
                else:
                    state, total = (a, b), cost + extra
                if state not in following or total < following[state][0]:
                    following[state] = (total, so_far + letter)
        paths = following
    return min((cost - model[a, b, 0], word) for (a, b), (cost, word) in paths.items())[1]


def hidden_words(word: str) -> set[str]:
    """Parts of what stands between two blanks, in lower case, that may hide words: with signs for letters or doubled letters."""
    if not _HIDES.search(word):
        return set()
    parts = {part.rstrip(_DECORATION) for run in _RUNS for part in run.findall(word)}
    return {part for part in parts if _HIDES.search(part) and any(map(str.isalpha, part))}


def restored(word: str, model: np.ndarray) -> str:
    """The words hidden in what stands between two blanks, or in letters spelled out one by one."""
    parts = {word} if _SPELLED.fullmatch(word) else hidden_words(word)
    return " ".join(sorted({restore(part, model) for part in parts} - parts))


def beginnings(text: str | None, known) -> np.ndarray:
    """Distinct hashes of the beginnings of a text's words and of the words restored through ``known``."""
    text = (text or "").lower()
    found = {known(word) for word in {*text.split(), *_SPELLED.findall(text)}}
    text = " ".join([text, *found]).encode()
    data = np.frombuffer(text.translate(_BLANK), np.uint8)
    parts, size = [np.zeros(0, np.uint64)], 1 << 18
    for at in range(0, len(data), size):  # a word cut at a block's end counts as two
        block = data[at:at + size]
        gap = block == 32
        edges = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True]))))
        starts, ends = edges[::2], edges[1::2]
        up, down = powers(0x2545F4914F6CDD1D, size + 1)
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * up[:len(block)], out=total[1:])
        for n in LENGTHS:
            long = (ends - starts >= n) if n < LENGTHS[-1] else slice(None)
            s, e = starts[long], ends[long] if n == LENGTHS[-1] else starts[long] + n
            parts.append(mix((total[e] - total[s]) * down[s] + np.uint64(n)))
    return np.unique(np.concatenate(parts))


def _reader(model: np.ndarray):
    return functools.lru_cache(200_000)(partial(restored, model=model))


def _examples(batches, model: np.ndarray):
    known = _reader(model)
    for batch in batches:
        found = [beginnings(t, known).view(np.int64) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.list_(pa.int64()))],
                                         ["doc_id", "toxic", "words"])


def _scores(batches, model: np.ndarray, words: np.ndarray, weights: np.ndarray):
    known = _reader(model)
    for batch in batches:
        held, scores = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            own = np.isin(words, beginnings(text, known), assume_unique=True)
            scores.append(float(sigmoid(weights[:-1][own].sum() + weights[-1])))
            held.append(held_out(doc_id))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(held), pa.array(scores)], ["doc_id", "held_out", "score"])


def held_out(doc_id: int | None) -> bool:
    """Whether a document's label is kept for testing."""
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 3 == 1


def learned(texts: DataFrame, labels: DataFrame, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word beginnings and their weights, from labelled documents that are not held out."""
    spark = texts.sparkSession
    chosen = (labels.where(F.col("toxic").isNotNull() & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1))
              .select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(FITTED_ON).dropDuplicates(["doc_id"]))
    examples = written(texts.join(F.broadcast(written(chosen, "labelled")), "doc_id").select("doc_id", "toxic", "text")
                       .mapInArrow(partial(_examples, model=model), "doc_id bigint, toxic int, words array<bigint>"), "examples")
    size = examples.groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in size}
    if not n.get(0) or not n.get(1):
        return np.zeros(0, np.uint64), np.array([np.log((n.get(1, 0) + 0.5) / (n.get(0, 0) + 0.5))])
    counts = (examples.select("toxic", F.explode("words").alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("bad >= 3"))
    lean = (F.col("bad") / n[1] - (F.col("n") - F.col("bad")) / n[0]) / F.sqrt((F.col("n") + 2) / (n[0] + n[1]))
    words = np.array([r["word"] for r in counts.orderBy(lean.desc(), "word").limit(KEPT).collect()], np.int64)
    kept = spark.createDataFrame([(int(w), i) for i, w in enumerate(words)], "word bigint, slot int")
    rows = (examples.select("doc_id", "toxic", F.explode("words").alias("word")).join(F.broadcast(kept), "word")
            .groupBy("doc_id", "toxic").agg(F.collect_set("slot").alias("slots")).collect())
    x, y = np.zeros((n[0] + n[1], len(words)), np.float32), np.zeros(n[0] + n[1])
    for i, r in enumerate(rows):  # documents without any of the words stay zero and clean
        x[i, r["slots"]], y[i] = 1, r["toxic"]
    y[len(rows):len(rows) + n[1] - int(y.sum())] = 1
    return words.view(np.uint64), fit(x, y, ridge=3e-6)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; a null or empty text is scored too.

    held_out marks the third of the doc_ids whose labels were not learned from; predicted is 1
    from a score of 0.7 on. Nothing but the text enters a score. Rows that repeat are all returned; labels that are null
    are left out; other columns are ignored. Without labels of both kinds every score is the share of toxic ones.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    model = letter_model(texts.select(F.col("text").cast("binary").alias("text")))
    words, weights = learned(texts, labels, model)
    return (texts.mapInArrow(partial(_scores, model=model, words=words, weights=weights),
                             "doc_id bigint, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents of a folder, learned from its labels."""
    return toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
