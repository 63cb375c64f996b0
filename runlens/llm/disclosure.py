"""Personal data in texts, and the words that give it away.

Patterns find addresses, numbers and names of machines. Blanking those is not
enough when other words identify them just as well: a word that the corpus shows
almost only in documents with one address discloses it. For every word of a document that holds a
protected value, its normalised pointwise mutual information with that value is estimated over
all documents; from a first threshold on the word is generalised in the documents
that hold the value, from a second one on it is removed.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.tables import table, written

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]+")

# Documents unseen so far that are taken to hold a word without the value beside it: a word seen
# once is judged too, but counts for less than one always seen with the same value.
UNSEEN = 0.2
GENERALISE, REMOVE = 0.8, 0.9
# Word counts a task holds before it passes them on.
HELD = 500_000


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str):
    """Spans of addresses: what can stand before an @, from the end of the last address on."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        last = found.end() if found else at + 1
        at = text.find("@", last)


def personal_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of personal data by kind, in code points, end exclusive."""
    out = {"email": list(emails(text)), "ip": [], "card": [], "phone": []}
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            out["ip"].append(m.span())
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out["card"].append(m.span())
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(c.isdecimal() for c in m[0]) <= 15:
                out["phone"].append(m.span())
    return out


def listed(spans: dict[str, list[tuple[int, int]]], kinds: list[str]) -> str:
    """``kind:start:end``, by kind as listed, then start, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k in kinds for a, b in sorted(spans.get(k, [])))


def other_words(text: str, spans: dict[str, list[tuple[int, int]]]) -> tuple[set[str], dict[str, list]]:
    """The protected values of a text, and where each word outside them stands."""
    taken = sorted((a, b, f"{kind}:{text[a:b]}") for kind, own in spans.items() for a, b in own)
    places, at = defaultdict(list), 0
    for m in WORD.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or m.end() <= taken[at][0]:
            places[m[0].lower()].append(m.span())
    return {value for *_, value in taken}, places


BASE = ("doc_id bigint, row_key bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base string, "
        "values array<string>, places array<struct<word:string,spans:string>>")


def _row_key(doc_id, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{doc_id}:{text}".encode(), digest_size=8).digest(), "big", signed=True)


def _found(batches):
    schema = None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            text = text or ""
            spans = personal_spans(text)
            values, places = other_words(text, spans) if any(spans.values()) else ((), {})
            rows.append({"doc_id": doc_id, "row_key": _row_key(doc_id, text), **{f"n_{k}": len(spans[k]) for k in KINDS},
                         "base": listed(spans, KINDS), "values": sorted(values),
                         "places": [{"word": w, "spans": ",".join(f"{a}:{b}" for a, b in p)} for w, p in places.items()]})
        schema = schema or pa.schema(
            [("doc_id", pa.int64()), ("row_key", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS), ("base", pa.string()),
             ("values", pa.list_(pa.string())),
             ("places", pa.list_(pa.struct([("word", pa.string()), ("spans", pa.string())])))])
        yield pa.RecordBatch.from_pylist(rows, schema)


def _word_documents(batches):
    """In how many of the task's documents each word occurs."""
    counts = Counter()

    def held():
        return pa.RecordBatch.from_pydict({"word": list(counts), "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(set(map(str.lower, set(WORD.findall(text or "")))))
            if len(counts) > HELD:
                yield held()
                counts.clear()
    yield held()


def disclosing_words(holders: DataFrame, documents: DataFrame, least: float) -> DataFrame:
    """``row_key, word, chance``: how surely a word of a document tells one of its protected values, from ``least`` on.

    That is the share of all documents with the word that hold the value too, so documents without the word do not matter.
    ``holders`` has ``row_key, copies, values, places``. Values that stand in exactly the same documents are
    judged as one, so a long list of addresses is not paired with every word beside it.
    """
    held = holders.select("row_key", "copies", F.explode("values").alias("value"))
    same = held.groupBy("value").agg(F.sum("copies").alias("n_value"),
                                     F.sum(F.xxhash64("row_key").cast("decimal(38,0)")).alias("rows"))
    held = held.join(same, "value").select("row_key", "copies", "n_value", "rows").distinct()
    beside = held.join(holders.select("row_key", F.explode("places.word").alias("word")), "row_key")
    pairs = written(beside.groupBy("n_value", "rows", "word").agg(F.sum("copies").alias("n_both")), "word-pairs")
    words = documents.select("text").mapInArrow(_word_documents, "word string, n bigint")
    words = written(words.join(holders.select(F.explode("places.word").alias("word")).distinct(), "word", "left_semi")
                    .groupBy("word").agg(F.sum("n").alias("n_word")), "word-counts")
    judged = pairs.join(words, "word").select("n_value", "rows", "word", (F.col("n_both") / (F.col("n_word") + UNSEEN)).alias("chance"))
    return beside.join(judged.where(F.col("chance") >= least), ["n_value", "rows", "word"]).groupBy("row_key", "word").agg(
        F.max("chance").alias("chance"))


def _merged(batches):
    """Base spans and those of disclosing words, as one list."""
    for batch in batches:
        out = []
        for base, more in zip(batch.column("base").to_pylist(), batch.column("more").to_pylist(), strict=True):
            own = defaultdict(list)
            for m in more or []:
                own[m["kind"]] += [tuple(map(int, s.split(":"))) for s in m["spans"].split(",")]
            out.append(",".join(x for x in (base, listed(own, ["generalise", "remove"])) if x))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], [*batch.schema.names, "spans"])


def disclosures(documents: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """One row per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    spans lists ``kind:start:end`` for the four patterned kinds, then for words to
    generalise and words to remove (code points, end exclusive); base_sha256 is the digest of the patterned
    ones. A null text counts as empty. Rows that repeat are all returned and count as documents of their own.
    Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = written(texts.mapInArrow(_found, BASE), "personal")
    holders = written(found.where(F.size("values") > 0).groupBy("row_key")
                      .agg(F.count("*").alias("copies"), F.first("values").alias("values"), F.first("places").alias("places")), "holders")
    kinds = written(disclosing_words(holders, texts, min(generalise, remove)).select(
        "row_key", "word", F.when(F.col("chance") >= remove, "remove").otherwise("generalise").alias("kind")), "disclosing-words")
    places = holders.select("row_key", F.explode("places").alias("p")).select("row_key", "p.word", "p.spans")
    more = kinds.join(places, ["row_key", "word"]).groupBy("row_key").agg(F.collect_list(F.struct("kind", "spans")).alias("more"))
    columns = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base string, more array<struct<kind:string,spans:string>>"
    return (found.drop("values", "places").join(more, "row_key", "left")
            .select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base", "more").mapInArrow(_merged, f"{columns}, spans string")
            .select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans"))


def _sanitised(batches):
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            text, parts, at = text or "", [], 0
            for a, b, kind in sorted((int(a), int(b), k) for k, a, b in (s.split(":") for s in (spans or "").split(",") if s)):
                if a >= at:
                    parts += [text[at:a], "" if kind == "remove" else "[word]" if kind == "generalise" else f"[{kind}]"]
                at = max(at, b)
            out.append("".join(parts) + text[at:])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.string())], ["doc_id", "text"])


def sanitised(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, text`` with the spans of ``disclosures`` replaced: values and generalised words by
    their kind in brackets, removed words by nothing. doc_id must be unique."""
    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(found.select("doc_id", "spans"), "doc_id")
            .mapInArrow(_sanitised, "doc_id bigint, text string"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and disclosing words in all documents of a folder."""
    return disclosures(table(spark, tables_dir, "documents"))
