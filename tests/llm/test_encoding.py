"""Piece ids and token counts against the model's own library. All texts are made up."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from tallyflow.llm import pieces, sentence_pieces, token_counts

ODD = [None, "", " ", "a  b", "   a   b ", "line\n\n next\r\n", "▁a▁▁b", "日本語 🙂 é\x00", "ab" * 3000, "</s> <s>", " \n ", "x" + " " * 70 + "y"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model(None))


def _texts() -> list:
    rng = random.Random(6)
    return ODD + ["".join(rng.choices("aAbehlo tnrs  \n.,'09éй中▁🙂", k=rng.randint(1, 90))) for _ in range(2000)]


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    rows = [(i, text, "x") for i, text in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string")
    encoded = sentence_pieces.encode(docs, restored_col="restored")
    for row in sentence_pieces.decode(encoded).collect():
        text = row["text"] or ""
        assert row["piece_ids"] == library.encode(text)
        assert row["decoded"] == text.replace("▁", " ")
        assert row["restored"]


def test_counts_equal_the_library_and_prefixes_fit(spark, library):
    texts = [x for x in _texts() if x is None or len(x) < 100]
    rows = [(i, text) for i, text in enumerate(texts)]
    for row in token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), limit=9).collect():
        text = row["text"] or ""
        assert row["n_tokens"] == len(library.encode(text))
        assert row["fitting_chars"] == max(i for i in range(len(text) + 1) if len(library.encode(text[:i])) <= 9)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(empty).count() == 0
    assert sentence_pieces.encode(empty).count() == 0
