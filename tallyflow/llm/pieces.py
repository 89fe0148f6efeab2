"""Exact byte-pair encoding by forward tables over prefixes, for the vocabulary of a SentencePiece model.

Of every prefix of a word, the encoding ends in exactly one piece: the one that follows a
shorter prefix's last piece as two neighbours in an encoding do. So one pass over a word
finds the encoding of each of its prefixes, and words sorted into a trie share the table of
their common prefix.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import sentencepiece

MARK = "▁"
KEPT_WORDS = 200_000
_MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def read_model(path: str | None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model file's content, from ``path`` or from ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def marked_words(text: str) -> list[str]:
    """Cut a text into words that are encoded apart from each other: each space becomes a mark before a word.

    No piece holds a mark after another character, and none holds a line break.
    """
    if not text:
        return []
    marked = (MARK + text.replace(" ", " " + MARK)).replace("\n", " \n")
    if MARK + " " in marked or marked[-1] == MARK or MARK in text:
        return _MARKED_WORD.findall(MARK + text.replace(" ", MARK))
    return marked.split(" ")


class Pieces:
    """A vocabulary with the forward tables that encode words by it; keeps the latest words' encodings."""

    def __init__(self, model: bytes) -> None:
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        plain = [i for i in range(size)
                 if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))]
        self.ids = {source.id_to_piece(i): i for i in plain}
        if any(MARK in piece.lstrip(MARK) or "\n" in piece for piece in self.ids):
            raise ValueError("the model has pieces that cross words or lines")
        self.order = {source.id_to_piece(i): (-source.get_score(i), i) for i in plain}
        self.longest = max(map(len, self.ids))
        bytes_at = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_ids = bytes_at
        texts = [b""] * size
        for piece, i in self.ids.items():
            texts[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(bytes_at):
            texts[i] = bytes([b])
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_size = np.array([len(x) for x in texts])
        self.text_start = np.cumsum(self.text_size) - self.text_size
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.encoded: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Byte-pair merges of a short text, best piece first and leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(self.order[pair][0], i) for i in range(len(parts) - 1)
                      if (pair := parts[i] + parts[i + 1]) in self.order]
            if not ranked:
                break
            i = min(ranked)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, left: str, right: str) -> bool:
        """Whether an encoding can hold ``right`` just after ``left`` (empty: at its start)."""
        if len(self.neighbours) >= 1_000_000:
            self.neighbours.clear()
        fits = self.merged(left + right) == ([left, right] if left else [right])
        self.neighbours[left, right] = fits
        return fits

    def tables(self, words: Iterable[str]) -> Iterator[tuple[str, list[str], list[int]]]:
        """For each word, the last piece and the number of pieces of every prefix's encoding.

        In sorted order the words are a depth-first walk of their trie: each starts from the
        table of the prefix that it shares with the word before. The lists change afterwards.
        """
        last, count, before = [""], [0], ""
        ids, longest, known = self.ids, self.longest, self.neighbours
        for word in words:
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same + 1 :], count[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    piece = word[start:end]
                    if piece not in ids and end - start > 1:
                        continue
                    fits = known.get((last[start], piece))
                    if fits or fits is None and self.follows(last[start], piece):
                        last.append(piece)
                        count.append(count[start] + (1 if piece in ids else len(piece.encode())))
                        break
            before = word
            yield word, last, count

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet; words that were not used for long are forgotten."""
        if len(self.encoded) > KEPT_WORDS:
            self.older, self.encoded = self.encoded, {}
        new = words.difference(self.encoded)
        known = new.intersection(self.older)
        self.encoded.update((word, self.older[word]) for word in known)
        for word, last, _ in self.tables(sorted(new - known)):
            ids: list[int] = []
            end = len(word)
            while end:
                piece = last[end]
                known = self.ids.get(piece)
                ids += [known] if known is not None else [self.byte_ids[b] for b in reversed(piece.encode())]
                end -= len(piece)
            self.encoded[word] = np.array(ids[::-1], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The piece ids of each text, as 32-bit integers in bytes."""
        cut = [marked_words(text) for text in texts]
        self.learn(set().union(*cut))
        return [b"".join(map(self.encoded.__getitem__, words)) for words in cut]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of lists of piece ids, where list i is ``ids[bounds[i]:bounds[i + 1]]``.

        Control pieces have no text; broken byte sequences become replacement characters.
        """
        start, size = self.text_start[ids], self.text_size[ids]
        first = bounds[:-1][np.diff(bounds) > 0]
        first = first[(size[first] > 0) & (self.text[np.minimum(start[first], len(self.text) - 1)] == 32)]
        start[first] += 1
        size[first] -= 1
        end = np.concatenate([[0], np.cumsum(size)])
        data = self.text[np.repeat(start - end[:-1], size) + np.arange(end[-1])].tobytes()
        cuts = end[bounds].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]

    def fitting(self, text: str, limit: int) -> int:
        """Code points of the longest prefix that takes at most ``limit`` pieces."""
        words = marked_words(text)
        sizes = np.cumsum([len(self.encoded[word]) // 4 for word in words])
        # A prefix that ends inside a word has at most one piece for each byte more than the words before it.
        at = int(np.searchsorted(sizes, limit, side="right"))
        done = sum(map(len, words[:at])) - 1
        if at < len(words):
            before = int(sizes[at - 1]) if at else 0
            _, _, count = next(self.tables([words[at]]))
            done += max(i for i, n in enumerate(count) if before + n <= limit)
        return max(0, done)


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """The encoder of a model, kept by each Python worker."""
    return Pieces(model)
