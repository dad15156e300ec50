"""Encode texts with a sentencepiece vocabulary of merges, and decode them again.

The distinct words of a batch, each with the mark that stands for the space
before it, are sorted, which is the order of a depth-first walk through their
trie. For every prefix the walk keeps the last piece of the prefix's best segmentation. A
word starts from the states of the prefix that it shares with the word before
it, and only works on the characters after that.

For such a vocabulary the best segmentation is the one that merging makes, and a
sequence is that one just if each two neighbouring pieces are what merging makes of
the two alone. So each prefix has exactly one last piece that fits, and no scores need
to be summed.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.batches import map_texts

MARK = "▁"
_WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: Longer batches share more words.
CHARS = 8_000_000
#: Pairs of pieces whose fit each worker remembers, and words whose ids it does.
REMEMBERED, WORDS = 1_000_000, 500_000


class Vocabulary:
    """Pieces of a sentencepiece model that merges characters, with byte pieces for the rest."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.rank = {self.pieces[i]: -model.get_score(i) for i in plain}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.control = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        self.begins = {x[:n] for x in self.ids for n in range(1, len(x) + 1)}
        self.steps: dict[str, tuple[str, list[tuple[str, int]]]] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        if any(MARK in x.lstrip(MARK) for x in self.ids) or len(self.bytes) != 256:
            raise ValueError("the vocabulary needs pieces within words and all 256 byte pieces")

    def merge(self, text: str) -> list[str]:
        """Segment a short text by merging its best pair of neighbours again and again."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == float("inf"):
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fit(self, left: str, right: str) -> bool:
        key = (left, right)
        found = self.fits.get(key)
        if found is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            found = self.fits[key] = self.merge(left + right) == [left, right]
        return found

    def _step(self, seen: str) -> tuple[str, list[tuple[str, int]]]:
        """Return the longest end of ``seen`` that begins a piece, and the pieces that it ends with, longest first."""
        if len(self.steps) >= REMEMBERED:
            self.steps.clear()
        ends = [seen[i:] for i in range(len(seen))]
        tail = next((x for x in ends if x in self.begins), "")
        found = self.steps[seen] = tail, [(x, len(x)) for x in ends if x in self.ids or len(x) == 1]
        return found

    def segment(self, words: list[str]) -> dict[str, list[int]]:
        """Return the ids of each of the sorted distinct ``words``."""
        found, before = {}, ""
        last: list[str] = [""]  # the last piece of each prefix of the word
        tails: list[str] = [""]  # the longest end of each prefix that begins a piece
        fits = self.fits
        for word in words:
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:]
            del tails[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                seen = tails[-1] + word[end - 1]
                step = self.steps.get(seen)
                if step is None:
                    step = self._step(seen)
                tail, candidates = step
                tails.append(tail)
                for piece, size in candidates:
                    before_it = last[end - size]
                    if not before_it:
                        break
                    fit = fits.get((before_it, piece))
                    if fit or fit is None and self._fit(before_it, piece):
                        break
                last.append(piece)
            ids, end = [], len(word)
            while end:
                piece = last[end]
                known = self.ids.get(piece)
                ids += [known] if known is not None else [self.bytes[b] for b in reversed(piece.encode("utf-8", "surrogatepass"))]
                end -= len(piece)
            found[word] = ids[::-1]
            before = word
        return found

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Return the ids of each text; only words that earlier texts did not have are segmented."""
        marked = [_WORDS.findall(MARK + x.replace(" ", MARK)) if x else [] for x in texts]
        if len(self.known) > WORDS:  # keep the last words and drop those before them
            self.before, self.known = self.known, {}
        needed = {w for words in marked for w in words} - self.known.keys()
        self.known |= {w: self.before[w] for w in needed & self.before.keys()}
        self.known |= {w: array("i", ids).tobytes() for w, ids in self.segment(sorted(needed - self.before.keys())).items()}
        return [None if x is None else np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for x, words in zip(texts, marked, strict=True)]

    def decode(self, ids: list[int] | None) -> str | None:
        if ids is None:
            return None
        raw = b"".join(bytes([self.byte_of[i]]) if i in self.byte_of else self.pieces[i].encode() for i in ids if i not in self.control)
        text = raw.decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_pieces(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (doc_id, ids) for every row; null for a null text, no ids for an empty one.

    ``model`` is the path of a sentencepiece model on every executor. The text is not
    normalised: each space becomes the mark, and one more stands before the text.
    """
    return map_texts(docs, text, [doc_id], "ids array<int>", lambda texts: [vocabulary(model).encode(texts)], CHARS)


def decode_pieces(encoded: DataFrame, model: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Return (doc_id, text) for every row: the text that was encoded.

    The one exception is a text that holds the mark itself, which comes back as a space.
    """
    @F.pandas_udf("string")
    def text(column):
        return column.map(lambda x: vocabulary(model).decode(None if x is None else x.tolist()))

    return encoded.select(encoded[doc_id], text(encoded[ids]).alias("text"))
