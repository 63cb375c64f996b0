"""Documents packed into training sequences of a fixed length, best fit first.

Every document becomes its token ids and an end id; one that is longer than a sequence is cut
into full sequences and a rest. Pieces are dealt into groups, and each group is packed by best-fit
decreasing: the longest piece first, each into the open sequence that it fills best. A segment
tree over the room left finds that sequence in logarithmic time. A group leaves at most a few
sequences partly empty, whatever the number of groups.
"""

from __future__ import annotations

import os
import struct
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.tables import table
from runlens.llm.token_files import WordTokenizer

CAPACITY = 4096
# Text of the documents packed together: thousands of sequences, little enough for one task.
GROUP_BYTES = 1 << 25
BATCH_BYTES = 4 << 20
PIECES = "doc_id bigint, piece int, start bigint, length int, ids binary"


def _batches(rows, schema: pa.Schema):
    """Rows (tuples whose last item is the ids) as record batches of a few megabytes."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row[-1]) + 64
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                     ("deal", pa.int64()), ("ids", pa.binary())])


def _cut(batches, tokenizer: str, capacity: int, end_id: int):
    """The pieces of this partition's documents, each with a number of its own to deal it by."""
    words, end, deal = WordTokenizer(tokenizer), struct.pack("<I", end_id), TaskContext.get().partitionId() << 40

    def pieces():
        nonlocal deal
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), words.encode(texts), strict=True):
                own += end
                for piece, at in enumerate(range(0, len(own), 4 * capacity)):
                    ids = own[at:at + 4 * capacity]
                    yield doc_id, piece, at // 4, len(ids) // 4, deal, ids
                    deal += 1

    yield from _batches(pieces(), _PIECES)


class OpenSequences:
    """Open sequences by the room they have left, under a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.sequences = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The least room, ``length`` at least, that an open sequence has; none if all are too full."""
        node = self.leaves + length
        while not self.count[node]:  # up to the first subtree of more room that is not empty
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:  # and down to its least room
            node *= 2
            node += not self.count[node]
        return node - self.leaves

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the sequence it fills best, or a new one: (sequence, offset)."""
        room = self.tightest(length)
        if room is None:
            room, sequence = self.capacity, self.opened
            self.opened += 1
        else:
            sequence = self.sequences[room].pop()
            self._change(room, -1)
        if room > length:
            self.sequences[room - length].append(sequence)
            self._change(room - length, 1)
        return sequence, self.capacity - room


_PACKED = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def _pack(batches, capacity: int):
    """Place pieces that come by group, the longest first."""
    def placed():
        group, sequences = None, None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("group", "doc_id", "piece", "start", "length")]
            for own, doc_id, piece, start, length, ids in zip(*columns, (i.as_py() for i in batch.column("ids")), strict=True):
                if own != group:
                    group, sequences = own, OpenSequences(capacity)
                sequence, offset = sequences.place(length)
                yield doc_id, piece, start, length, (group << 32) + sequence, offset, ids

    yield from _batches(placed(), _PACKED)


def packed_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its ids and its place in a sequence.

    Columns ``doc_id, piece, start, length, sequence_id, offset, ids``: start counts the ids of the
    document before this piece, offset those of the sequence. The pieces of a sequence lie side by side from 0.
    A null or empty text is the end id alone. Rows with equal or null doc_ids are each packed. Other columns are
    ignored; an empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    pieces = texts.mapInArrow(partial(_cut, tokenizer=tokenizer, capacity=capacity, end_id=end_id),
                              PIECES.replace("ids", "deal bigint, ids"))
    return (pieces.withColumn("group", F.pmod(F.xxhash64("deal"), F.lit(groups)).cast("int")).drop("deal")
            .repartitionById(groups, "group").sortWithinPartitions("group", F.desc("length"), "doc_id", "piece")
            .mapInArrow(partial(_pack, capacity=capacity),
                        PIECES.replace("ids binary", "sequence_id bigint, offset bigint, ids binary")))


def packed_training_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of the folder's documents lies, with the checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(table(spark, tables_dir, "documents"), tokenizer).select(
        "doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "sequence_id", "offset")
