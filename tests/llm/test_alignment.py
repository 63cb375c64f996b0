"""Token links against a walk over both token lists, document by document."""

import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from runlens.llm import alignment
from tests.llm.odd_documents import SCHEMA, odd_documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walk(first, second, text):
    """(first ids, second ids, groups, links) of a text; nothing if a tokenizer does not give it back."""
    letters = alignment.byte_alphabet()
    a = first.encode(f" {text}", add_special_tokens=False).ids
    b = second.encode(text)
    ends = []
    for tokens in ([bytes(letters[c] for c in first.id_to_token(i)) for i in a],
                   [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]):
        if not text or b"".join(tokens) != f" {text}".encode():
            return [], [], [], []
        ends.append(np.cumsum([len(t) for t in tokens]).tolist())
    links, groups, i, j, own = [], [], 0, 0, ([], [])
    while i < len(a):
        links.append((a[i], b[j]))
        step = ends[0][i] - ends[1][j]
        if step <= 0:
            own[0].append(a[i])
        if step >= 0:
            own[1].append(b[j])
        i, j = i + (step <= 0), j + (step >= 0)
        if step == 0:
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            own = ([], [])
    return a, b, groups, links


def expected_rows(rows):
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    walked = [(doc_id, *walk(first, second, text or "")) for doc_id, text, *_ in rows]
    counts = collections.Counter(link for *_, links in walked for link in links)
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return counts, [(doc_id, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                     hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for doc_id, a, b, groups, links in walked]


def test_documents_and_pairs_match_a_walk(spark):
    rng = random.Random(11)
    docs, rows = odd_documents(spark, [" ".join(rng.choice(["red", "unbelievable", "Straße", "x1", "the", "zzz", "don't", "a,b"]) for _ in range(rng.randint(1, 80)))
                                       for _ in range(60)])
    index = alignment.token_links(docs, *FILES)
    scores = alignment.pair_scores(index)
    counts, expected = expected_rows(rows)
    assert sorted(map(repr, map(tuple, alignment.aligned_documents(index, scores).collect()))) == sorted(map(repr, expected))
    assert {(r.a, r.b): r.links for r in scores.collect()} == counts


def test_blocks_words_and_chunks_of_any_size_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 300)
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 50)
    monkeypatch.setattr(alignment, "REMEMBERED", 5)
    texts = [f"the red {i} fox and the the the the fox {'again ' * (i % 7)}end" for i in range(40)]
    batch = {"doc_id": list(range(40)), "text": texts}
    monkeypatch.setattr(alignment, "TaskContext", type("Here", (), {"get": staticmethod(lambda: type("Task", (), {"partitionId": lambda self: 1})())}))
    parts = [p for p in alignment._indexed([pa.RecordBatch.from_pydict(batch)], *FILES) if p.num_rows]
    index = spark.createDataFrame([tuple(r.values()) for p in parts for r in p.to_pylist()], alignment.INDEX)
    assert index.select("block").distinct().count() > 3
    found = alignment.aligned_documents(index, alignment.pair_scores(index)).collect()
    assert sorted(map(tuple, found)) == sorted(expected_rows(list(zip(range(40), texts)))[1])


def test_bitmaps_hold_documents_and_counts():
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(0, 40, 3000) ** 2 // 40 << alignment.PLACE_BITS | rng.integers(0, 500, 3000))
    counts = rng.integers(1, 70, len(keys))
    found = collections.Counter()
    for pairs, plane, dense, maps in alignment.bitmaps(keys, counts, 500):
        for pair, bits in zip(pairs.tolist(), maps.to_pylist(), strict=True):
            places = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8))) if dense else np.frombuffer(bits, np.uint16)
            found.update({(pair, int(p)): 1 << max(plane - 1, 0) for p in places})
    mask = (1 << alignment.PLACE_BITS) - 1
    assert found == {(int(k) >> alignment.PLACE_BITS, int(k) & mask): n for k, n in zip(keys, counts.tolist())}


def test_an_empty_table_has_no_links(spark):
    index = alignment.token_links(spark.createDataFrame([], SCHEMA), *FILES)
    assert alignment.pair_scores(index).collect() == alignment.aligned_documents(index, alignment.pair_scores(index)).collect() == []
