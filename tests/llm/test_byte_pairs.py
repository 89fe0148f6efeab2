"""Byte-level ids against the library of the vocabulary. All texts are made up."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
import tiktoken

from tallyflow.llm import byte_pairs

# The split pattern that comes with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "a  b", "\n\n x\r\n", "he'll we've 'tis ''s 's's", "日本語 🙂 é\x00", "ab" * 30_000, "中" * 9_000, " " * 5_000 + "x", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    lines = map(bytes.split, byte_pairs.read_ranks(None).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    rng = random.Random(8)
    texts = ODD + ["".join(rng.choices("'''  \n\tsrtvemldxA1é!-中\x85 ", k=rng.randint(1, 40))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, token_ids string")
    encoded = byte_pairs.encode(docs, offsets_col="places", decoded_col="bytes")
    for row in byte_pairs.decode(encoded).collect():
        text = row["text"] or ""
        assert row["token_ids"] == library.encode_ordinary(text)
        assert row["decoded"] == text and bytes(row["bytes"]) == text.encode()
        tokens = [library.decode_single_token_bytes(i) for i in row["token_ids"]]
        assert row["places"] == np.cumsum([0, *map(len, tokens)])[:-1].tolist()


def test_packed_ids_hold_the_same_numbers(spark, library):
    docs = spark.createDataFrame([("one two's", 1), (None, 1)], "text string, other int")
    packed = byte_pairs.encode(docs, packed=True)
    rows = {r["text"]: bytes(r["token_ids"]) for r in packed.collect()}
    assert rows == {"one two's": np.array(library.encode_ordinary("one two's"), "<u4").tobytes(), None: b""}
    assert {r["decoded"] for r in byte_pairs.decode(packed).collect()} == {"one two's", ""}
    assert byte_pairs.encode(docs.limit(0)).count() == 0


def test_every_character_has_the_class_that_the_library_gives_it():
    classes = byte_pairs.character_classes() // 16
    kinds = {"a": byte_pairs.LETTER, "1": byte_pairs.NUMBER, "!": byte_pairs.SIGN, "\t": byte_pairs.SPACE}
    for before, kind in kinds.items():
        # In this vocabulary a character joins the one before it if, and only if, no word begins there.
        ranks = {bytes([i]): i for i in range(256)}
        ranks |= {before.encode() + bytes([lead]): 256 + lead for lead in range(0x80, 0xF8)}
        joining = tiktoken.Encoding("joining", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        others = [c for c in range(0x80, 0x110000) if not 0xD800 <= c < 0xE000]
        assert all((joining.encode_ordinary(before + chr(c))[0] > 255) == (classes[c] == kind) for c in others)
