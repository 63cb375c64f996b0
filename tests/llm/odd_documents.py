"""Made-up documents with the odd rows that every corpus operator has to take."""

SCHEMA = "doc_id bigint, text string, lang string, source string, pair string, `group` int, place int"


def odd_documents(spark, texts):
    """Documents with the given texts, with nulls, repeated ids and columns named like those the operators use."""
    texts = [*texts, None, "", " ", "\t\n", "one", "One two", "a  b", " lead and trail ", "nbsp here x", "x" * 60_000, "\x01 \x01",
             "naïve café ☃ 漢字 🎉", "<|endoftext|> <s> </s>", "▁ looks like a border", "NULL\x00BYTE", "same text", "same text", "same text"]
    rows = [(None if i % 9 == 7 else i * 7 % 50, t, None, None if i % 5 == 1 else f"s{i % 2}", "p", i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3), [*rows, rows[0]]
