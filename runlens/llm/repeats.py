"""Removing long word runs that already stand earlier in the corpus.

Comparing every window of words with every other would move the whole corpus many
times over. Recompression narrows that down. Twice, neighbouring symbols that a
coin toss on their names puts on opposite sides are joined to one named pair; names
are hashes, so every task gives equal text equal names, and whether a word starts a
symbol depends on the few words around it alone. Every window therefore holds a
symbol start that its copies hold in the same place. The smallest name of the text
around these starts stands for the window. Only names shared within the corpus point
to possible repeats, and only their windows are then compared as a whole.

Equal neighbours fall on the same side, so a run of one word stays as it is.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.tables import table, written
from runlens.llm.words import mix, ngrams, word_hashes

ROUNDS = 2
# Whether a symbol starts at a word depends on the three words before it and the three from it on.
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


# Rows without a doc_id count as the document with this one, the greatest there is.
NO_ID = (1 << 63) - 1


def symbol_starts(words: np.ndarray) -> np.ndarray:
    """Whether a symbol starts at each word after the pairing rounds."""
    names, starts = words, np.arange(len(words))
    for turn in range(ROUNDS):
        side = (mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        joined = np.flatnonzero(side[:-1] & ~side[1:])
        names = names.copy()
        names[joined] = mix(names[joined] * np.uint64(3) + names[joined + 1])
        keep = np.ones(len(names), bool)
        keep[joined + 1] = False
        names, starts = names[keep], starts[keep]
    out = np.zeros(len(words), bool)
    out[starts] = True
    return out


def window_names(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The name that stands for each window of ``size`` words, and all names at symbol starts."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    half = size // 4  # words on either side of a start that its name covers
    around = ngrams(words, 2 * half)
    names = np.where(symbol_starts(words)[half:half + len(around)], around, _NONE)
    width, least, reach = size - 2 * half + 1, names, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:len(least) - step], least[step:])
        reach += step
    return least, names[names != _NONE]


def _key(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big", signed=True)


def _profiles(batches):
    for batch in batches:
        counts, keys, digests = [], [], []
        for text in batch.column("text").to_pylist():
            words = (text or b"").split()
            plain = b" ".join(words)
            counts.append(len(words))
            keys.append(_key(plain))
            digests.append(hashlib.sha256(plain).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()),
                                          pa.array(digests, pa.string())], ["doc_id", "n_words", "text_key", "digest"])


def _names(batches, size: int):
    done = set()  # copies of a text in the same task add nothing
    for batch in batches:
        names, keys, again = [], [], []
        for text in batch.column("text").to_pylist():
            chosen, every = window_names(word_hashes(text), size)
            if not len(chosen) or (key := _key(b" ".join(text.split()))) in done:
                continue
            done.add(key)
            chosen = np.unique(chosen)
            found, counts = np.unique(every, return_counts=True)
            names.append(chosen)
            keys.append(np.full(len(chosen), key, np.int64))
            again.append(np.isin(chosen, found[counts > 1], assume_unique=True))
        if names:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names).view(np.int64)), pa.array(np.concatenate(keys)),
                                              pa.array(np.concatenate(again))], ["name", "text_key", "again"])


def _own(batches):
    """Rows whose text is the one that ``text_key`` names."""
    for batch in batches:
        keys = [_key(b" ".join(text.split())) for text in batch.column("text").to_pylist()]
        yield batch.filter(pc.equal(pa.array(keys, pa.int64()), batch.column("text_key")))


def _windows(batches, size: int):
    """The windows whose name is shared, each with two hashes of its words."""
    for batch in batches:
        out = []
        for doc_id, text, shared in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "names")), strict=True):
            words = word_hashes(text)
            chosen, _ = window_names(words, size)
            at = np.flatnonzero(np.isin(chosen, np.array(shared, np.int64).view(np.uint64)))
            if len(at):
                check = ngrams(mix(words), size)[at] >> np.uint64(33)
                out.append((ngrams(words, size)[at].view(np.int64), check.astype(np.int32),
                            np.full(len(at), doc_id, np.int64), at.astype(np.int32)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)],
                                             ["words", "check", "doc_id", "at"])


def _kept(batches, size: int):
    for batch in batches:
        removed, digests = [], []
        for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist(), strict=True):
            words = text.split()
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, np.array(starts) + size, -1)
            kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
            removed.append(len(words) - len(kept))
            digests.append(b" ".join([words[i] for i in kept]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(removed, pa.int64()),
                                          pa.array(digests, pa.binary())], ["doc_id", "text_key", "n_removed", "kept"])


def repeated_windows(documents: DataFrame, size: int = 20) -> tuple[DataFrame, DataFrame]:
    """Profiles of all documents, and the texts that lose words: ``doc_id, text_key, n_removed, kept``."""
    if size < 16:
        raise ValueError("windows must have 16 words or more")
    texts = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    profiles = written(texts.mapInArrow(_profiles, "doc_id bigint, n_words bigint, text_key bigint, digest string"), "profiles")

    by_name = "PARTITION BY name ORDER BY text_key"
    shared = written(
        texts.mapInArrow(partial(_names, size=size), "name bigint, text_key bigint, again boolean")
        .select("*", F.expr(f"lag(text_key) OVER ({by_name})").alias("before"),
                F.expr(f"lead(text_key) OVER ({by_name})").alias("after"))
        .where("again OR before <> text_key OR after <> text_key")
        .select("name", "text_key").distinct(), "shared_names")

    # Each text stands in its first document; that copy alone is searched.
    firsts = profiles.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    wanted = shared.groupBy("text_key").agg(F.collect_list("name").alias("names")).join(firsts, "text_key")
    suspects = written(texts.join(wanted, "doc_id").select("doc_id", "text_key", "text", "names")
                       .mapInArrow(_own, "doc_id bigint, text_key bigint, text binary, names array<bigint>")
                       .dropDuplicates(["doc_id", "text_key"]), "suspects")
    by_words = "PARTITION BY words, check ORDER BY doc_id, at"
    repeats = (suspects.mapInArrow(partial(_windows, size=size), "words bigint, check int, doc_id bigint, at int")
               .select("doc_id", "at", F.expr(f"lag(doc_id) OVER ({by_words})").alias("before"))
               .where("before IS NOT NULL").groupBy("doc_id").agg(F.collect_list("at").alias("starts")))
    repeats = written(repeats, "repeats")
    cut = suspects.drop("names").join(repeats, "doc_id").mapInArrow(
        partial(_kept, size=size), "doc_id bigint, text_key bigint, n_removed bigint, kept binary")
    return profiles, cut


def without_repeats(documents: DataFrame, size: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` once repeated runs of ``size`` words are gone.

    A word goes if a window of ``size`` consecutive words that covers it also starts
    earlier: in a document of a smaller doc_id, or earlier in the same one. Windows are
    those of the input, not of what is left. The digest is that of the kept words joined
    by single spaces. A null text has no words. Every input row gives one row; a row without a
    doc_id counts as the last. Other columns are ignored.
    """
    profiles, cut = repeated_windows(documents, size)
    first = profiles.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    cut = cut.select("text_key", "n_removed", F.sha2("kept", 256).alias("cut_digest"))
    copy = (F.col("n_words") >= size) & ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    return (profiles.join(first.join(cut, "text_key", "left"), "text_key")
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_words",
                    F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("cut_digest", "digest")).alias("kept_sha256")))


def first_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of a folder without word runs of 20 or more that stand earlier."""
    return without_repeats(table(spark, tables_dir, "documents"), size=20)
