"""Token ids of documents in seekable zstandard files.

A file is a row of independent zstandard frames, each with the ids (unsigned
32-bit, little-endian) of some whole documents, then the seek table of the public
zstandard seekable format in a skippable frame: for every frame its compressed and
its plain size and the low 32 bits of the XXH64 of its content. Any zstandard reader can
read the file as one stream; with the seek table, a reader decompresses only the
frames of the documents it is asked for. ``documents.parquet`` beside the files
says where each document's ids are.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.tables import table
from runlens.session import new_work_path

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1 << 20
# Text that a task splits into words at a time, and what the words it remembers may take.
CHUNK_BYTES, CACHE_BYTES = 1 << 20, 72 << 20
# What a remembered word takes beside its own bytes and its ids.
WORD_OVERHEAD = 170
GAP = re.compile(rb"[\x20\x09-\x0D]")
# Signs that a tokenizer parts from the letters before them.
SIGNS = b".,;:!?#$%&*"
# Bytes of lower-case Latin letters in UTF-8, those with accents included.
LATIN = bytes([*range(0x61, 0x7B), *range(0x80, 0xC9)])
# The first byte of marks that join with some letters only in lower case.
JOINING = b"\xcc"
# A sign that never joins with the words around it.
BORDER = "\x01"
PLACES = "doc_id bigint, file string, frame int, offset bigint, n_tokens bigint"


def _uri(folder: str) -> str:
    """A path without a scheme, or with ``file:/``, as a full URI."""
    return folder if "://" in folder else f"file://{folder.removeprefix('file:')}"


@functools.cache
def _tokenizers(path: str):
    """The tokenizer of a file and, if it lower-cases text and marks the ends of words, a quicker one.

    The quicker one leaves out all normalising and takes words of lower-case Latin letters only, for which both
    agree. With it come the ids that end a word.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer, models
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    suffix = parts["model"].get("end_of_word_suffix")
    if not suffix or '"Lowercase"' not in json.dumps(parts["normalizer"]):
        return Tokenizer.from_file(path), None, None
    parts["normalizer"], parts["pre_tokenizer"] = None, {"type": "Sequence", "pretokenizers": [
        {"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
    ends = np.zeros(max(parts["model"]["vocab"].values()) + 1, bool)
    ends[[i for token, i in parts["model"]["vocab"].items() if token.endswith(suffix)]] = True
    letters = Tokenizer.from_str(json.dumps(parts))
    # Each word is asked for once, so the model need not remember any itself.
    letters.model = models.BPE(parts["model"]["vocab"], [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["model"]["merges"]],
                               cache_capacity=0, end_of_word_suffix=suffix, unk_token=parts["model"].get("unk_token"))
    return Tokenizer.from_file(path), letters, ends


def _parts(text: bytes):
    """A text in pieces of about ``CHUNK_BYTES`` that end where a word ends."""
    at = 0
    while len(text) - at > CHUNK_BYTES:
        end = GAP.search(text, at + CHUNK_BYTES)
        if end is None:
            break
        yield text[at:end.start()]
        at = end.start()
    yield text[at:]


class WordTokenizer:
    """Encodes texts with a tokenizer that treats white space as a border, remembering words.

    It splits about ``CHUNK_BYTES`` of text at a time and forgets words not met lately, so that
    those it knows take ``CACHE_BYTES`` at most. A task makes its own, so that its words are freed when it ends.
    """

    def __init__(self, path: str):
        (self.tokenizer, self.letters, self.ends), self.known, self.older, self.held = _tokenizers(path), {}, {}, 0
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        (self.border,) = self.tokenizer.encode(BORDER, add_special_tokens=False).ids

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """The ids of each text in turn, packed; a null text has none."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text or b"")
            size += len(waiting[-1])
            if size >= CHUNK_BYTES:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[bytes]) -> Iterator[bytes]:
        *short, last = texts or [b""]  # all but the last are short together
        yield from self._words(short)
        if texts:
            yield b"".join(self._words([part])[0] for part in _parts(last))

    def _lowered(self, text: bytes) -> bytes:
        """The text with A-Z in lower case, so that fewer words differ, where the tokenizer gives it the same ids."""
        lower = text.lower() if self.letters and JOINING not in text else text
        return text if any(token in lower for token in self.added) else lower

    def _words(self, texts: list[bytes]) -> list[bytes]:
        split = [self._lowered(text).split() for text in texts]
        if self.held > CACHE_BYTES // 2:  # words that are not met again before the next time are forgotten
            self.older, self.known, self.held = self.known, {}, 0
        new = set(itertools.chain.from_iterable(split)).difference(self.known)
        again = [w for w in new if w in self.older]
        self.known.update((w, self.older[w]) for w in again)
        self.held += sum(map(len, again)) + (WORD_OVERHEAD + 12) * len(again)
        new.difference_update(again)
        if self.letters:
            new = self._learn_letters(new)
        plain = [w for w in new if BORDER.encode() not in w]
        for at in range(0, len(plain), 500):  # many words in one go, with a border sign between them
            part = plain[at:at + 500]
            (found,) = self.tokenizer.encode_batch_fast([f" {BORDER} ".join([w.decode() for w in part])], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            cuts = np.flatnonzero(ids == self.border)
            self._remember(part, ids, np.append(0, cuts + 1), np.append(cuts, len(ids)))
        for word in new.difference(plain):
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4")
            self._remember([word], ids, np.array([0]), np.array([len(ids)]))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _remember(self, words: list[bytes], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        packed = ids.tobytes()
        self.known.update(zip(words, [packed[a:b] for a, b in zip((4 * starts).tolist(), (4 * ends).tolist(), strict=True)], strict=True))
        self.held += len(packed) + sum(map(len, words)) + WORD_OVERHEAD * len(words)

    def _learn_letters(self, new: set[bytes]) -> set[bytes]:
        """Learn the words that are Latin letters, signs at the end aside; return the others."""
        lower = [word for word in new if word.isalpha() and word.islower()]
        rest, stems = new.difference(lower), {}
        for word in rest:
            stem = word.lower().rstrip(SIGNS)
            if stem.isalpha() or not stem.isascii() and not stem.translate(None, LATIN) and (text := stem.decode()).isalpha() and text.islower():
                stems[word] = stem
        unknown = list(set(stems.values()).difference(self.known).union(lower))
        for at in range(0, len(unknown), 500):
            part = unknown[at:at + 500]
            (found,) = self.letters.encode_batch_fast([b" ".join(part).decode()], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(self.ends[ids]) + 1
            self._remember(part, ids, np.append(0, ends[:-1]), ends)
        known, held = self.known, 0
        for word, stem in stems.items():
            if word != stem:
                ids, sign = known[stem], word[len(stem):]
                if sign:
                    if sign not in known:
                        found = np.array(self.tokenizer.encode(sign.decode(), add_special_tokens=False).ids, "<u4")
                        self._remember([sign], found, np.array([0]), np.array([len(found)]))
                    ids += known[sign]
                known[word] = ids
                held += len(word) + len(ids) + WORD_OVERHEAD
        self.held += held
        return rest.difference(stems)


def seek_table(entries: list[tuple[int, int, int]]) -> bytes:
    """The closing frame: one (compressed size, plain size, checksum) for each frame before it."""
    body = b"".join(struct.pack("<III", *e) for e in entries) + struct.pack("<IBI", len(entries), 0x80, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(file) -> list[tuple[int, int, int, int]]:
    """(start, compressed size, plain size, checksum) of every frame of an open file."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 12 * count)
    out, at = [], 0
    for packed, plain, checksum in struct.iter_unpack("<III", file.read(12 * count)):
        out.append((at, packed, plain, checksum))
        at += packed
    return out


def _write(batches, folder: str, tokenizer: str, end_id: int):
    """Write this partition's documents as one file; yield where each one is."""
    words, end = WordTokenizer(tokenizer), struct.pack("<I", end_id)
    name = f"tokens-{TaskContext.get().partitionId():06d}.zst"
    store, root = pa.fs.FileSystem.from_uri(folder)
    draft = f"{root}/.{name}.{uuid.uuid4().hex}"  # a repeated task replaces the file in one step
    packer, entries, ids, waiting, out = zstandard.ZstdCompressor(level=3), [], [], 0, None

    def flush():
        plain = b"".join(ids)
        packed = packer.compress(plain)
        out.write(packed)
        entries.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        ids.clear()

    for batch in batches:
        if batch.num_rows and out is None:
            out = store.open_output_stream(draft)
        places = []
        texts = (text.as_py() for text in batch.column("text"))
        for doc_id, own in zip(batch.column("doc_id").to_pylist(), words.encode(texts), strict=True):
            if waiting and waiting + len(own) > FRAME_BYTES:
                flush()
                waiting = 0
            ids.append(own + end)
            places.append({"doc_id": doc_id, "file": name, "frame": len(entries), "offset": waiting // 4,
                           "n_tokens": len(own) // 4 + 1})
            waiting += len(own) + 4
        yield pa.RecordBatch.from_pylist(places, pa.schema(
            [("doc_id", pa.int64()), ("file", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("n_tokens", pa.int64())]))
    if out is not None:
        flush()
        out.write(seek_table(entries))
        out.close()
        store.move(draft, f"{root}/{name}")


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents in ascending doc_id order; return where each one is.

    ``folder`` is a URI that every executor can write to. File names sort in doc_id
    order. A null text is written as ``end_id`` alone; rows without a doc_id come first; rows with
    equal doc_ids are all written. Other columns are ignored. No documents give no files.
    """
    spark = documents.sparkSession
    folder = _uri(folder)
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(root)
    places = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
              .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id").sortWithinPartitions("doc_id")
              .mapInArrow(partial(_write, folder=folder, tokenizer=tokenizer, end_id=end_id), PLACES))
    places.write.parquet(f"{folder}/documents.parquet")
    return spark.read.schema(PLACES).parquet(f"{folder}/documents.parquet")


def _read(batches, folder: str):
    """The packed ids of the asked documents; each frame is decompressed once for neighbouring rows."""
    store, root = pa.fs.FileSystem.from_uri(folder)
    file, frames, opened, at, plain = None, [], None, None, b""
    for batch in batches:
        ids = []
        for name, frame, offset, count in zip(*(batch.column(c).to_pylist() for c in ("file", "frame", "offset", "n_tokens")),
                                              strict=True):
            if name != opened:
                if file:
                    file.close()
                file, opened, at = store.open_input_file(f"{root}/{name}"), name, None
                frames = read_seek_table(file)
            if frame != at:
                start, packed, size, checksum = frames[frame]
                file.seek(start)
                plain, at = zstandard.ZstdDecompressor().decompress(file.read(packed), max_output_size=size), frame
                if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
                    raise ValueError(f"frame {frame} of {name} is damaged")
            ids.append(plain[4 * offset:4 * (offset + count)])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])
    if file:
        file.close()


def read_tokens(places: DataFrame, folder: str) -> DataFrame:
    """``places`` with the packed ids of each document, read from the files in ``folder``."""
    folder = _uri(folder)
    return (places.select("doc_id", "file", "frame", "offset", "n_tokens").sortWithinPartitions("file", "frame", "offset")
            .mapInArrow(partial(_read, folder=folder), f"{PLACES}, ids binary"))


def _checksums(batches):
    for batch in batches:
        sums = [zlib.crc32(ids) for ids in batch.column("ids").to_pylist()]
        counts = [len(ids) // 4 for ids in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("doc_id", "file", "frame", "offset")] + [pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "file", "frame", "offset", "n_tokens", "ids_crc32"])


def token_index(places: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` as read back from the files.

    start counts the ids of all documents before this one in the order of the files.
    """
    read = read_tokens(places, folder).mapInArrow(_checksums, f"{PLACES}, ids_crc32 bigint")
    frames = places.groupBy("file", "frame").agg(F.sum("n_tokens").alias("n"))
    files = frames.groupBy("file").agg(F.sum("n").alias("n")).select(
        "file", F.expr("coalesce(sum(n) OVER (ORDER BY file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("of_file"))
    starts = frames.join(files, "file").select("file", "frame", (F.col("of_file") + F.expr(
        "coalesce(sum(n) OVER (PARTITION BY file ORDER BY frame ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")).alias("before"))
    return (read.join(starts, ["file", "frame"])
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def written_and_reread(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents to token files in the shared work folder and index them from there."""
    folder = new_work_path(documents.sparkSession, "tokens")
    places = write_token_files(documents, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_index(places, folder)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token index of all documents of a folder."""
    return written_and_reread(table(spark, tables_dir, "documents"))
