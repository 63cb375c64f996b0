"""Remembered words give the ids that the tokenizer gives for the whole text."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from runlens.llm.token_files import WordTokenizer

# Made-up pieces of text: letters of several scripts, signs, special tokens and marks that join with the letter before.
PIECES = [*"abcdefgstXYZéñßüÅ0123456789", *".,;:!?#$%&*'|<>-", "́", "ﬁ", "Ω", "中", "​", " ", "'s", "'ll", "&&&", "###",
          "!!", "...", "<|endoftext|>", "<|EndOfText|>", "\u0331", "H\u0331", "J\u030c", "\u0307", "\u0240", "\u0250", "İ", "K", " ", " ", "\n"]


def test_words_with_signs_are_encoded_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, rng = Tokenizer.from_file(path), random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(20_000)]
    for text, ids in zip(texts, WordTokenizer(path).encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_words_that_differ_in_case_are_remembered_once():
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    first, second = words.encode([b"Rain, rain", b"RAIN, Rain"])
    assert first == second and set(words.known) == {b"rain", b"rain,", b","}
