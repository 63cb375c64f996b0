"""Packed sequences hold every token once, and few sequences more than the tokens need."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from runlens.llm import packing
from tests.llm.odd_documents import SCHEMA, odd_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_best_fit_matches_a_search_through_all_open_sequences():
    rng = random.Random(3)
    for capacity in (1, 7, 100):
        opened, rooms = packing.OpenSequences(capacity), {}
        for length in sorted((rng.randint(1, capacity) for _ in range(300)), reverse=True):
            fits = [room for room in rooms.values() if room >= length]
            sequence, offset = opened.place(length)
            assert capacity - offset == (min(fits) if fits else capacity)
            assert rooms.get(sequence, capacity) == capacity - offset
            rooms[sequence] = capacity - offset - length


def test_all_tokens_are_packed_without_gaps(spark):
    rng = random.Random(5)
    docs, rows = odd_documents(spark, ["word " * rng.randint(1, 300) for _ in range(40)])
    tokenizer = Tokenizer.from_file(FILE)
    expected = sorted((doc_id or -1, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]) for doc_id, text, *_ in rows)
    found = packing.packed_documents(docs, FILE, capacity=128).collect()
    sequences, documents = {}, {}
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and (r.length == 128 or r.piece == 0 or ids[-1] == 1) and r.start == 128 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id or -1, []).append(ids)
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert ends[:-1] == [a for a, _ in sorted(places)] and ends[-1] <= 128
    total = sum(len(ids) for _, ids in expected)
    assert sum(len(i) for parts in documents.values() for i in parts) == total
    assert {k: sorted(i for p in v for i in p) for k, v in documents.items()} == {
        k: sorted(i for d, ids in expected if d == k for i in ids) for k, _ in expected}
    assert len(sequences) <= -(-total // 128) + 2


def test_an_empty_table_has_no_sequences(spark):
    assert packing.packed_documents(spark.createDataFrame([], SCHEMA), FILE).collect() == []


def test_checksums_of_a_folder(spark, sf001):
    tokenizer = Tokenizer.from_file(FILE)
    found = {(r.doc_id, r.piece): r for r in packing.packed_training_sequences(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = found.pop((r.doc_id, piece))
            assert (part.start, part.length, part.ids_crc32) == (at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()))
    assert not found
