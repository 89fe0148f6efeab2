"""Byte-level byte-pair encoding of texts, and decoding.

Texts are first cut into words: contractions, runs of letters, of numbers and of other signs,
each with the one space before it, and runs of white space. Where words begin follows from a
small automaton over classes of characters. Its steps are functions from state to state, and
functions can be joined in any grouping, so the states of a whole batch of texts are found
with array operations: each block's function first, then the state at each block's start,
then all states. Each distinct word is merged once, and its ids are kept.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tallyflow.llm.batches import text_slices
from tallyflow.session import ship_library
from tallyflow.sources.tables import read_table

KEPT_WORDS = 200_000
LONG_WORD = 256
BLOCK = 64
UNMERGED = 1 << 30

# Classes of characters; the letters that end contractions have their own. END stands between texts.
END, LETTER, NUMBER, SIGN, BLANK, SPACE, QUOTE, ONE, FIRST, E, L = range(11)
_CLASSES = {" ": BLANK, "'": QUOTE, "s": ONE, "t": ONE, "m": ONE, "d": ONE, "r": FIRST, "v": FIRST, "e": E, "l": L}
# Letters and numbers new in Unicode 16, which the tables of older Python versions lack.
_NEW_LETTERS = (
    "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B-1138B 1138E-1138E "
    "11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF-18CFF "
    "1E5D0-1E5ED 1E5F0-1E5F0"
)
_NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
_WHITE = "\t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# States: what the last character was. QUOTED is a quote that begins a word; HALF and HALF_L are the first of two
# letters after it; SHORT is the letter that completes a contraction.
NONE, IN_LETTERS, IN_NUMBERS, IN_SIGNS, AT_BLANK, AT_SPACE, QUOTED, HALF, HALF_L, SHORT = range(10)


def _next_states() -> np.ndarray:
    """The state after each class (times 16) and state."""
    after = np.zeros((16, 16), np.uint8)
    plain = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SIGN: IN_SIGNS, BLANK: AT_BLANK, SPACE: AT_SPACE, QUOTE: QUOTED,
             ONE: IN_LETTERS, FIRST: IN_LETTERS, E: IN_LETTERS, L: IN_LETTERS}
    for kind, state in plain.items():
        after[kind] = state
    after[QUOTE, [IN_SIGNS, AT_BLANK, QUOTED]] = IN_SIGNS
    after[ONE, QUOTED] = after[E, HALF] = after[L, HALF_L] = SHORT
    after[FIRST, QUOTED], after[L, QUOTED] = HALF, HALF_L
    return after.ravel()


def _first_states() -> np.ndarray:
    """Whether a word begins at a character, by the states before it, at it and after it."""
    begins = np.zeros((10, 10, 10), bool)
    letters, spaces = [IN_LETTERS, HALF, HALF_L], [AT_BLANK, AT_SPACE]
    goes_on = {IN_LETTERS: [*letters, AT_BLANK], IN_NUMBERS: [IN_NUMBERS, AT_BLANK], IN_SIGNS: [IN_SIGNS, QUOTED, AT_BLANK],
               QUOTED: [], AT_BLANK: spaces, AT_SPACE: spaces}
    for state, before in goes_on.items():
        begins[:, state] = True
        begins[before, state] = False
    for state in (HALF, HALF_L):
        begins[:, state] = True
        begins[:, state, SHORT] = False
    # The last of several spaces is apart from the others, unless the text ends there.
    for state in spaces:
        begins[:, state, [s for s in range(10) if s not in (NONE, *spaces)]] = True
    return begins.ravel()


_NEXT, _BEGINS = _next_states(), _first_states()


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point, times 16."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1
    )
    for ranges, kind in ((_NEW_LETTERS, LETTER), (_NEW_NUMBERS, NUMBER)):
        for first, last in (x.split("-") for x in ranges.split()):
            classes[int(first, 16) : int(last, 16) + 1] = kind
    classes[[ord(c) for c in _WHITE]] = SPACE
    for character, kind in _CLASSES.items():
        classes[ord(character)] = kind
    return classes * 16


def states(classes: np.ndarray) -> np.ndarray:
    """The automaton's state after each character, from their classes (times 16)."""
    blocks = -(-len(classes) // BLOCK)
    steps = np.zeros((blocks, BLOCK), np.uint8)
    steps.ravel()[: len(classes)] = classes
    steps = np.ascontiguousarray(steps.T)
    # What each block makes of every state.
    made = np.repeat(np.arange(10, dtype=np.uint8)[:, None], blocks, axis=1)
    for step in steps:
        made = _NEXT[made + step]
    # What all blocks up to each one make of it together.
    width = 1
    while width < blocks:
        made[:, width:] = np.take_along_axis(made[:, width:], made[:, :-width].astype(np.intp), axis=0)
        width *= 2
    state = np.concatenate([[np.uint8(NONE)], made[NONE, :-1]])
    found = np.empty_like(steps)
    for i, step in enumerate(steps):
        state = found[i] = _NEXT[state + step]
    return found.T.ravel()[: len(classes)]


def cut_words(texts: list[str]) -> Iterator[list[str]]:
    """The words of each text; put together they are the text."""
    joined = "\0".join([*texts, ""])
    classes = character_classes()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    classes[ends] = END
    at = states(classes).astype(np.intp)
    code = at * 10
    code[1:] += at[:-1] * 100
    code[:-1] += at[1:]
    begins = _BEGINS[code]
    begins[ends] = True
    places = np.flatnonzero(begins)
    last = np.searchsorted(places, ends).tolist()
    places = places.tolist()
    first = 0
    for end in last:
        cuts = places[first : end + 1]
        yield [joined[a:b] for a, b in zip(cuts, cuts[1:])]
        first = end + 1


def read_ranks(path: str | None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """The file of ranks, from ``path`` or from ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class BytePairs:
    """A vocabulary of byte sequences by rank, which is also their id; keeps the latest words' ids."""

    def __init__(self, ranks: bytes) -> None:
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        texts = [b""] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            texts[i] = token
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.size = np.array([len(x) for x in texts])
        self.start = np.cumsum(self.size) - self.size
        self.encoded: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merged(self, word: bytes) -> list[bytes]:
        """Merge neighbours while any two make a token: the least rank first, the leftmost among equals."""
        if len(word) > LONG_WORD:
            return self._merged_long(word)
        rank = self.ids.get
        parts = [word[i : i + 1] for i in range(len(word))]
        ranks = [rank(word[i : i + 2], UNMERGED) for i in range(len(word) - 1)]
        while ranks:
            least = min(ranks)
            if least == UNMERGED:
                break
            i = ranks.index(least)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], UNMERGED)
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], UNMERGED)
        return parts

    def _merged_long(self, word: bytes) -> list[bytes]:
        """The same by a queue of pairs, in time that hardly grows faster than the word."""
        parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        queue = [(r, i, word[i : i + 2]) for i in range(len(word) - 1) if (r := self.ids.get(word[i : i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, token = heapq.heappop(queue)
            j = after[i]
            if parts[i] is None or j == len(word) or parts[i] + parts[j] != token:
                continue
            parts[i], parts[j] = token, None
            after[i] = after[j]
            if after[j] < len(word):
                before[after[j]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(word):
                    token = parts[a] + parts[after[a]]
                    if token in self.ids:
                        heapq.heappush(queue, (self.ids[token], a, token))
        return [part for part in parts if part is not None]

    def learn(self, words: set[str]) -> None:
        """Merge the words that are not known yet; words that were not used for long are forgotten."""
        if len(self.encoded) > KEPT_WORDS:
            self.older, self.encoded = self.encoded, {}
        for word in words.difference(self.encoded):
            known = self.older.get(word)
            if known is None:
                raw = word.encode()
                tokens = [raw] if raw in self.ids else self.merged(raw)
                known = b"".join([self.ids[token].to_bytes(4, "little") for token in tokens])
            self.encoded[word] = known

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers in bytes."""
        cut = list(cut_words(texts))
        self.learn(set().union(*cut))
        return [b"".join(map(self.encoded.__getitem__, words)) for words in cut]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token's bytes begin in the text, and where the last one's end."""
        return np.concatenate([[0], np.cumsum(self.size[ids])])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a list of ids."""
        at = self.offsets(ids)
        return self.text[np.repeat(self.start[ids] - at[:-1], self.size[ids]) + np.arange(at[-1])].tobytes()


@lru_cache(maxsize=2)
def byte_pairs(ranks: bytes) -> BytePairs:
    """The encoder of a file of ranks, kept by each Python worker."""
    return BytePairs(ranks)


def _ids(value: bytes | list[int] | None) -> np.ndarray:
    return np.frombuffer(value or b"", "<i4") if isinstance(value, bytes) else np.array(value or [], np.int32)


def encode(
    df: DataFrame,
    text_col: str = "text",
    ids_col: str = "token_ids",
    ranks_path: str | None = None,
    packed: bool = False,
    offsets_col: str | None = None,
    decoded_col: str | None = None,
) -> DataFrame:
    """Add the token ids of each whole text, without special tokens.

    With ``packed`` the ids are one binary value of little-endian 32-bit integers instead of
    an array. ``offsets_col`` adds the place in the text's UTF-8 bytes where each token
    begins, to find the text of a run of tokens. ``decoded_col`` adds the bytes that the ids
    decode to, made in the same task. Null and empty texts have no ids. Existing columns of the
    added names are replaced; all others are kept.
    """
    ship_library(df.sparkSession)
    ranks = read_ranks(ranks_path)
    added = [StructField(ids_col, BinaryType() if packed else ArrayType(IntegerType()))]
    added += [StructField(offsets_col, ArrayType(IntegerType()))] if offsets_col else []
    added += [StructField(decoded_col, BinaryType())] if decoded_col else []
    df = df.drop(*[field.name for field in added])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(ranks)
        for batch in batches:
            for part in text_slices(batch, text_col):
                found = encoder.encode([x or "" for x in part.column(text_col).to_pylist()])
                lists = [_ids(ids) for ids in found]
                columns = [pa.array(found if packed else lists, pa.binary() if packed else pa.list_(pa.int32()))]
                if offsets_col:
                    columns.append(pa.array([encoder.offsets(ids)[:-1] for ids in lists], pa.list_(pa.int32())))
                if decoded_col:
                    columns.append(pa.array([encoder.decode(ids) for ids in lists], pa.binary()))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *[f.name for f in added]])

    return df.mapInArrow(run, StructType([*df.schema, *added]))


def decode(df: DataFrame, ids_col: str = "token_ids", text_col: str = "decoded", ranks_path: str | None = None) -> DataFrame:
    """Add the text of each list of ids (an array or packed); null and empty lists give an empty text.

    Bytes that are no UTF-8, as where a list was cut inside a character, become replacement
    characters. An existing column named ``text_col`` is replaced.
    """
    ship_library(df.sparkSession)
    ranks = read_ranks(ranks_path)
    df = df.drop(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = byte_pairs(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                texts = [decoder.decode(_ids(ids)).decode("utf-8", "replace") for ids in part.column(ids_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, text_col])

    return df.mapInArrow(run, StructType([*df.schema, *df.select(F.lit("").alias(text_col)).schema]))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode(docs, packed=True, decoded_col="decoded")
    return encoded.select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
