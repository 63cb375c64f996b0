"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers cut at every single space between two words, so a text is aligned word by word and
each distinct word only once a task. Two token ids are linked where their bytes overlap.

The links are kept as an inverted index. Documents are numbered in blocks; for every pair of ids a
block has a compressed bitmap of the documents that hold the pair, merged by OR from the parts of the block, and
further bitmaps, one for each binary digit of the links beyond the first (the planes). Set bits give
a pair's documents and links without its occurrences being listed anywhere. The bitmaps then
take each pair's score back to the documents.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.tables import table, written

# A space with a word on both sides: no token of either tokenizer lies across it.
BORDER = re.compile(r"(?<=\S) (?=\S)")
# Characters aligned at a time, new words encoded at a time, and words a task remembers.
CHUNK, WORDS, REMEMBERED = 1 << 20, 2000, 150_000
# Bits of a token id and of a document's place in its block; pairs of a document that a block may hold.
ID_BITS, PLACE_BITS, BLOCK_PAIRS = 20, 15, 4_000_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_DOCUMENT = [("doc_id", pa.int64()), ("place", pa.int32()), *((c, pa.int64()) for c in COUNTS), ("groups", pa.string())]
_POSTING = [("pair", pa.int64()), ("plane", pa.int32()), ("dense", pa.bool_()), ("documents", pa.binary())]
_INDEX = pa.schema([("block", pa.int64()), *_DOCUMENT, *_POSTING])
INDEX = ("block bigint, doc_id bigint, place int, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
         "pair bigint, plane int, dense boolean, documents binary")


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable bytes stand for themselves, others follow 255."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(others)}}


@functools.cache
def _encoders(byte_level: str, pieces: str):
    """For both tokenizers of a Python worker: a function from text to ids, and the bytes of every id."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import sentencepiece
    from tokenizers import Tokenizer
    first, second, letters = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces), byte_alphabet()
    first.encode_special_tokens = True
    with open(byte_level, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    bytes_a = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        bytes_a[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
               for i in range(second.get_piece_size())]

    def encode_a(text: str) -> list[int]:
        return first.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids

    return (encode_a, bytes_a, np.array([len(b) for b in bytes_a])), (
        functools.partial(second.encode, num_threads=1), bytes_b, np.array([len(b) for b in bytes_b]))


class Aligner:
    """Aligns words and remembers them: their counts, linked pairs and groups as text."""

    def __init__(self, byte_level: str, pieces: str):
        self.first, self.second = _encoders(byte_level, pieces)
        self.digits = [str(i) for i in range(max(len(self.first[1]), len(self.second[1])))]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts, self.pairs = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode words in one text, joined by spaces; one that does not come back whole gets no groups."""
        text = " ".join(words)
        plain, (encode_a, bytes_a, sizes_a), (encode_b, bytes_b, sizes_b) = f" {text}".encode(), self.first, self.second
        a, b = encode_a(text), encode_b(text)
        if b"".join(map(bytes_a.__getitem__, a)) != plain or b"".join(map(bytes_b.__getitem__, b)) != plain:
            if len(words) > 1:
                self._learn(words[:len(words) // 2])
                self._learn(words[len(words) // 2:])
            else:
                self.known[words[0]] = len(self.groups)
                self.groups.append(None)
                self.counts = np.vstack([self.counts, np.zeros((1, 4), np.int64)])
            return
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        ends_a, ends_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        marks = np.zeros(len(plain) + 1, np.uint8)
        marks[ends_a] = 1
        marks[ends_b] += 2
        cuts = np.flatnonzero(marks)  # between two cuts lies one link, between two common cuts one group
        is_a, is_b = marks[cuts] & 1, marks[cuts] >> 1
        pairs = (a[np.cumsum(is_a) - is_a] << ID_BITS) | b[np.cumsum(is_b) - is_b]
        common = cuts[(is_a & is_b) > 0]
        upto = [np.searchsorted(places, ends, "right") for places in (ends_a, ends_b, common, cuts)]
        counts = np.diff(np.array(upto).T, axis=0, prepend=np.zeros((1, 4), np.int64))
        # The groups as text: each one's first ids, then its second ones; a line for each word.
        of_a, of_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        order = np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")
        signs = np.full(len(order), ",", object)
        side = np.concatenate([2 * of_a, 2 * of_b + 1])[order]
        last = np.append(side[1:] != side[:-1], True)
        signs[last] = np.where(side[last] & 1, np.where(np.isin(common[side[last] // 2], ends), "\n", ";"), "|")
        ids = np.concatenate([a, b])[order].tolist()
        lines = "".join(itertools.chain.from_iterable(zip(map(self.digits.__getitem__, ids), signs.tolist()))).split("\n")
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups.extend(lines[:-1])
        self.counts, self.pairs = np.vstack([self.counts, counts]), np.concatenate([self.pairs, pairs])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Of each text its counts and groups; and of all links, in order, the text and the pair."""
        split = [BORDER.split(text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self._forget()
        new = sorted(set(itertools.chain.from_iterable(split)).difference(self.known))
        apart = [w for w in new if w[0].isspace() or w[-1].isspace()]
        inner = [w for w in new if not (w[0].isspace() or w[-1].isspace())]
        for words in itertools.chain((inner[i:i + WORDS] for i in range(0, len(inner), WORDS)), ([w] for w in apart)):
            self._learn(words)
        own = [list(map(self.known.__getitem__, words)) for words in split]
        groups = [[self.groups[i] for i in words] for words in own]
        own = [[] if None in found else words for words, found in zip(own, groups, strict=True)]
        text_of, words = np.repeat(np.arange(len(own)), [len(w) for w in own]), np.fromiter(itertools.chain.from_iterable(own), np.int64)
        counts = np.zeros((len(texts), 4), np.int64)
        np.add.at(counts, text_of, self.counts[words])
        links = self.counts[words, 3]
        starts = (np.cumsum(self.counts[:, 3]) - self.counts[:, 3])[words]
        at = np.arange(links.sum()) + np.repeat(starts - (np.cumsum(links) - links), links)
        return (counts, ["" if None in found else ";".join(found) for found in groups], np.repeat(text_of, links), self.pairs[at])


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def bitmaps(keys: np.ndarray, counts: np.ndarray, documents: int):
    """(pairs, plane, dense, bitmaps) of a block's distinct ``pair << PLACE_BITS | place`` keys and their link counts.

    Plane 0 holds the documents of a pair, plane k those whose links beyond the first have the binary digit k - 1.
    A bitmap with few bits set lists their places as 16-bit numbers instead.
    """
    width = (documents + 7) // 8
    planes = itertools.chain([(0, keys)], ((k + 1, keys[((counts - 1) >> k & 1) > 0]) for k in range(int(counts.max(initial=1) - 1).bit_length())))
    for plane, own in planes:
        pairs, places = own >> PLACE_BITS, (own & (1 << PLACE_BITS) - 1).astype(np.uint16)
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(first, len(pairs)))
        dense = 2 * sizes > width
        offsets = np.append(0, np.cumsum(2 * sizes[~dense])).astype(np.int32)
        listed = places[~np.repeat(dense, sizes)]
        yield pairs[first[~dense]], plane, False, pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(listed)])
        packed = []
        for start, size in zip(first[dense].tolist(), sizes[dense].tolist()):
            bits = np.zeros(8 * width, np.uint8)
            bits[places[start:start + size]] = 1
            packed.append(np.packbits(bits).tobytes())
        yield pairs[first[dense]], plane, True, pa.array(packed, pa.binary())


def _rows(columns: dict, count: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type) for f in _INDEX], schema=_INDEX)


def _indexed(batches, byte_level: str, pieces: str):
    """The documents of this partition and, block by block, the bitmaps of their pairs."""
    aligner, block, place, held = Aligner(byte_level, pieces), TaskContext.get().partitionId() << 32, 0, []

    def closed():
        keys, counts = _merged(*(np.concatenate(c) for c in zip(*held)))
        for pairs, plane, dense, documents in bitmaps(keys, counts, place):
            for at in range(0, len(pairs), 100_000):
                part = pairs[at:at + 100_000]
                yield _rows({"block": np.full(len(part), block), "pair": part, "plane": np.full(len(part), plane, np.int32),
                             "dense": np.full(len(part), dense), "documents": documents[at:at + 100_000]}, len(part))

    def chunks():
        for batch in batches:
            waiting, size = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), (t.as_py() for t in batch.column("text"))):
                waiting.append((doc_id, text or ""))
                size += len(text or "") + 100
                if size > CHUNK:
                    yield waiting
                    waiting, size = [], 0
            if waiting:
                yield waiting

    for chunk in chunks():
        if held and (place + len(chunk) > 1 << PLACE_BITS or sum(len(k) for k, _ in held) > BLOCK_PAIRS):
            yield from closed()
            block, place, held = block + 1, 0, []
        counts, groups, text_of, pairs = aligner.align([text for _, text in chunk])
        yield _rows({"block": np.full(len(chunk), block), "doc_id": [d for d, _ in chunk], "place": np.arange(place, place + len(chunk), dtype=np.int32),
                     **dict(zip(COUNTS, counts.T)), "groups": [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]}, len(chunk))
        held.append(_merged(pairs << PLACE_BITS | text_of + place, np.ones(len(pairs), np.int64)))
        place += len(chunk)
    if held:
        yield from closed()


def token_links(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The index of a corpus, written to the shared work folder: a row per document and the bitmaps of every pair.

    ``byte_level`` is the file of a byte-level tokenizer, ``pieces`` that of a sentencepiece model. A text that is null or
    empty, or that one of the tokenizers does not give back byte by byte, has no tokens. Rows with equal or null
    doc_ids are documents of their own. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return written(texts.mapInArrow(functools.partial(_indexed, byte_level=byte_level, pieces=pieces), INDEX), "token-links")


def pair_scores(index: DataFrame) -> DataFrame:
    """``pair, a, b, links, documents, best`` of every linked pair; best: no other first id has more links with this second one."""
    bits = F.when(F.col("dense"), F.bitmap_count("documents")).otherwise(F.expr("octet_length(documents) div 2"))
    counted = index.where("pair IS NOT NULL").select("pair", "plane", bits.alias("bits")).groupBy("pair").agg(
        F.sum(F.expr("bits * shiftleft(1L, greatest(plane - 1, 0))")).alias("links"), F.sum(F.expr("if(plane = 0, bits, 0)")).alias("documents"))
    a, b = F.shiftright("pair", ID_BITS).cast("int"), F.col("pair").bitwiseAND((1 << ID_BITS) - 1).cast("int")
    scored = counted.select("pair", a.alias("a"), b.alias("b"), "links", "documents")
    return scored.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one block: its documents with the scores that the bitmaps of their pairs bring."""
    documents, sums = [], np.zeros((1 << PLACE_BITS, 2), np.int64)
    for batch in batches:
        documents.append(batch.filter(pc.is_null(batch.column("plane"))))
        listed = batch.filter(pc.invert(pc.fill_null(batch.column("dense"), True)))
        for part, dense in ((listed, False), (batch.filter(pc.fill_null(batch.column("dense"), False)), True)):
            links = 1 << np.maximum(part.column("plane").to_numpy() - 1, 0).astype(np.int64)
            values = np.stack([links * part.column("best").cast(pa.int64()).to_numpy(), links * part.column("links").to_numpy()], 1)
            if dense:
                for bits, value in zip(part.column("documents"), values):
                    sums[np.flatnonzero(np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8)))] += value
            elif part.num_rows:
                bits = part.column("documents")
                offsets = np.frombuffer(bits.buffers()[1], np.int32)[bits.offset:bits.offset + len(bits) + 1] // 2
                places = np.frombuffer(bits.buffers()[2], np.uint16)[offsets[0]:offsets[-1]]
                for i in (0, 1):
                    np.add.at(sums[:, i], places, np.repeat(values[:, i], np.diff(offsets)))
    for batch in documents:
        own = sums[batch.column("place").to_numpy(zero_copy_only=False).astype(np.int64)] if batch.num_rows else sums[:0]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", *COUNTS)), pa.array(own[:, 0]), pa.array(own[:, 1]),
                                          batch.column("groups")], ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])


def aligned_documents(index: DataFrame, scores: DataFrame) -> DataFrame:
    """Every document of the index: its tokens, groups and links, and what ``scores`` says of its links.

    n_best counts links whose pair is the best of its second id, count_sum adds up the corpus-wide links of every link's pair.
    """
    postings = index.where("pair IS NOT NULL").select("block", "pair", "plane", "dense", "documents").join(
        scores.select("pair", "links", "best"), "pair").drop("pair")
    rows = index.where("pair IS NULL").select("block", "doc_id", "place", *COUNTS, "groups")
    return rows.unionByName(postings, allowMissingColumns=True).groupBy("block").applyInArrow(
        _summed, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")


def cross_tokenizer_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The folder's documents under a byte-level and a sentencepiece tokenizer, aligned."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    index = token_links(table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return aligned_documents(index, pair_scores(index))
