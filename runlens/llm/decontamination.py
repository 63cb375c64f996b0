"""Finding test items of a benchmark in documents, also slightly changed ones.

An item that stands in a text with at most e edits leaves one of any e + 1 pieces of it
untouched. So each item is cut into that many pieces, all pieces are searched at once, and
around each hit the whole item is compared with Myers' bit-parallel edit distance. Letter case,
ASCII punctuation and white space do not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.tables import table

# One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 20
# Characters of items searched in one pass over the documents; this bounds what each task holds.
BLOCK_CHARS = 1_000_000
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: str | None) -> str:
    """Lower case, with everything but letters, digits and non-ASCII signs as single spaces."""
    return b" ".join((text or "").lower().encode().translate(_PLAIN).split()).decode()


def pieces(item: str) -> list[tuple[int, str]]:
    """The pieces of an item, one more than its allowed edits, and where they start."""
    count = len(item) // CHARS_PER_EDIT + 1
    cuts = [len(item) * i // count for i in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def closest(item: str, text: str, masks: dict[str, int]) -> tuple[int, int]:
    """The fewest edits between the item and any part of the text, and where the best part ends."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    more, less, edits = full, 0, size
    best, end = size, 0
    for i, c in enumerate(text):
        same = masks.get(c, 0)
        across = (((same & more) + more) ^ more) | same | less
        rise, fall = less | ~(across | more) & full, more & across
        edits += bool(rise & top) - bool(fall & top)
        if edits < best:
            best, end = edits, i + 1
        rise, fall = rise << 1 & full, fall << 1 & full
        down = same | less
        more, less = (fall | ~(down | rise)) & full, rise & down
    return best, end


class Searcher:
    """Searches texts for the items of one block."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, found = [], {}
        for item_id, text in items:
            masks: dict[str, int] = {}
            for i, c in enumerate(text):
                masks[c] = masks.get(c, 0) | 1 << i
            for start, piece in pieces(text):
                found.setdefault(piece, []).append((len(self.items), start))
            self.items.append((item_id, text, masks))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def search(self, text: str | None) -> dict[int, int]:
        """The items found in a text, each with its fewest edits."""
        text, seen, out = plain(text), set(), {}
        for last, (size, places) in self.automaton.iter(text) if self.items else ():
            for number, start in places:
                item_id, item, masks = self.items[number]
                edits = len(item) // CHARS_PER_EDIT
                begin = last + 1 - size - start
                if (number, begin) in seen or out.get(item_id) == 0:
                    continue
                seen.add((number, begin))
                fewest = 0 if text.startswith(item, max(begin, 0)) else closest(
                    item, text[max(begin - edits, 0):begin + len(item) + edits], masks)[0]
                if fewest <= edits:
                    out[item_id] = min(fewest, out.get(item_id, fewest))
        return out


def blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in plain form, a bounded number at a time; null and empty ones left out."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        text = plain(row["text"])
        if text:
            block.append((row["item_id"], text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def _matches(batches, items):
    searcher = Searcher(items)
    for batch in batches:
        rows = [(d, i, e) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                for i, e in searcher.search(t).items()]
        doc_ids, item_ids, edits = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(item_ids, pa.int64()), pa.array(edits, pa.int32())],
                                         ["doc_id", "item_id", "edits"])


def _clean(batches, items):
    searcher = Searcher(items)
    for batch in batches:
        yield batch.filter(pa.array([not searcher.search(t) for t in batch.column("text").to_pylist()], pa.bool_()))


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits``: every benchmark item that stands in a document, with its fewest edits.

    An item may differ by one edit in 20 characters. Null and empty texts match nothing; rows that repeat
    are all returned; other columns are ignored. An empty table on either side gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for items in blocks(benchmark):
        part = texts.mapInArrow(partial(_matches, items=items), "doc_id bigint, item_id bigint, edits int")
        found = part if found is None else found.unionByName(part)
    return found


def decontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for items in blocks(benchmark):
        documents = documents.mapInArrow(partial(_clean, items=items), documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all documents of a folder."""
    return leaked_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
