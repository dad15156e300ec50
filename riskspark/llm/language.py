"""Language identification of mixed-language text.

Every word gets a score for each language from hashed character trigrams. The
script of its letters, found by code-point ranges, first narrows the languages that it
can be in. Viterbi's algorithm then labels the sequence of words, at a fixed
cost for each switch, so that a text falls into spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.batches import keep_texts, map_texts, runs
from riskspark.llm.hashing import mix

BUCKETS = 1 << 15
#: Training texts for each language, about, at most.
SAMPLE = 5_000
SWITCH_COST = 12.0
#: Characters labelled together, for up to four languages; longer batches let more texts share each step along the words.
CHARS = 4_000_000
#: Characters whose trigrams are looked at together, and scores of letters held at a time.
PART, HELD = 500_000, 4_000_000

#: First code point of each script's range and the script; from one start to the next.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"),
    (0x0B80, "tamil"), (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x2C60, "latin"), (0x2C80, "other"), (0x3040, "kana"), (0x3100, "han"), (0x3130, "hangul"), (0x3190, "other"),
    (0x31F0, "kana"), (0x3200, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "latin"), (0xFB10, "other"), (0x20000, "han"), (0x32000, "other"),
]
_STARTS = np.array([s for s, _ in SCRIPTS], np.uint32)
_NAMES = sorted({n for _, n in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(n) for _, n in SCRIPTS])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


@dataclass
class Words:
    """Runs of letters of some texts: where each starts and ends, its text, script and trigram buckets."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    script: np.ndarray
    buckets: np.ndarray
    offsets: np.ndarray
    letters_before: np.ndarray


def _words(texts: list[str | None]) -> Words:
    texts = [x or "" for x in texts]
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([1] + [len(x) + 1 for x in texts])
    folded = np.where(letter, codes, 0).astype(np.uint64)
    folded[(codes >= 65) & (codes <= 90)] += np.uint64(32)
    folded[(codes >= 0xC0) & (codes <= 0xDE) & letter] += np.uint64(32)
    around = folded * np.uint64(1 << 21)
    around[1:] += folded[:-1]
    around[:-1] += folded[1:] * np.uint64(1 << 42)
    buckets = (mix(around[letter]) >> np.uint64(49)).astype(np.int64)
    script = _SCRIPT[np.searchsorted(_STARTS, codes[starts], "right") - 1]
    return Words(starts, ends, np.searchsorted(offsets, starts, "right") - 1, script, buckets, offsets,
                 np.concatenate(([0], np.cumsum(ends - starts))))


@dataclass
class LanguageModel:
    """Languages, log-probabilities of trigram buckets and the scripts that each is written in."""

    languages: list[str]
    scores: np.ndarray  # bucket, language
    scripts: np.ndarray  # script, language

    @property
    def chars(self) -> int:
        """Characters to label together, so that memory does not grow with the number of languages."""
        return CHARS * 4 // max(4, len(self.languages))

    def label(self, texts: list[str | None]) -> list[list]:
        """Return for each text its main language, that language's share of the letters, and all spans.

        A span has start and length in characters. A text without letters has ``und``, 0 and no spans, and
        so has every text if no language was learned. Letters of a script that no learned language uses get
        the likeliest one, but count for no share.
        """
        parts = [self._scored(texts, start, end) for start, end in runs([x or "" for x in texts], PART)] if self.languages else []
        starts, ends, owner, known, by_word = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.int64)] * 5
        if not len(starts):
            return [["und"] * len(texts), [0.0] * len(texts), [[] for _ in texts]]
        labels = _viterbi(by_word, np.bincount(owner, minlength=len(texts)))

        sizes = ends - starts
        n = len(self.languages)
        count = lambda weights: np.bincount(owner * n + labels, weights, len(texts) * n).reshape(-1, n)
        letters, sure = count(sizes), count(sizes * known)
        total = letters.sum(1)
        names = [self.languages[i] if t else "und" for i, t in zip(letters.argmax(1), total, strict=True)]
        shares = np.take_along_axis(sure, letters.argmax(1)[:, None], 1)[:, 0] / np.maximum(total, 1)
        first = np.flatnonzero(np.concatenate(([True], (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1]))))
        last = np.concatenate((first[1:], [len(labels)])) - 1
        spans = [[] for _ in texts]
        for text, start, end, name in zip(owner[first].tolist(), starts[first].tolist(), ends[last].tolist(), labels[first].tolist(), strict=True):
            spans[text].append({"start": start, "length": end - start, "lang": self.languages[name]})
        return [names, shares.tolist(), spans]

    def _scored(self, texts: list[str | None], start: int, end: int) -> tuple[np.ndarray, ...]:
        """Return for each word of ``texts[start:end]`` its start and end in its text, that text, whether some language uses its script, and its scores."""
        words = _words(texts[start:end])
        able = self.scripts[words.script]
        known = able.any(1)
        scores = np.empty(able.shape, np.float32)
        before, step = words.letters_before, max(1, HELD // len(self.languages))
        cuts = np.unique(np.searchsorted(before, np.arange(0, before[-1], step), "left")).tolist() if len(known) else []
        for a, b in zip(cuts, [*cuts[1:], len(known)]):
            if a < b:
                scores[a:b] = np.add.reduceat(self.scores[words.buckets[before[a]:before[b]]], before[a:b] - before[a], axis=0)
        scores[~(able | ~known[:, None])] = -1e9
        begin = words.offsets[words.owner]
        return words.starts - begin, words.ends - begin, words.owner + start, known, scores


def _viterbi(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the best label of each word; the texts' words stand one after another.

    All texts advance together by one word a step; shorter ones drop out as they end.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(counts.max()), "left")
    came = np.tile(np.arange(scores.shape[1], dtype=np.int16), (len(scores), 1))
    best = scores[first[:active[0]]].astype(float)
    ended = np.zeros(len(order), np.int64)
    for t in range(1, len(active)):
        k = active[t]
        ended[k:len(best)] = best[k:].argmax(1)
        best, now = best[:k], first[:k] + t
        top = best.argmax(1)
        switched = best[np.arange(k), top] - SWITCH_COST
        better = switched[:, None] > best
        if better.any():
            came[now] = np.where(better, top[:, None], came[now])
            best = np.maximum(best, switched[:, None])
        best = best + scores[now]
    ended[:len(best)] = best.argmax(1)
    labels = np.zeros(len(scores), np.int64)
    state = ended.copy()
    for t in range(len(active) - 1, -1, -1):
        now = first[:active[t]] + t
        labels[now] = state[:active[t]]
        state[:active[t]] = came[now, state[:active[t]]]
    return labels


def learn_languages(docs: DataFrame, use: Column, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                    sample: int = SAMPLE) -> LanguageModel:
    """Learn from the texts with a language for which ``use``, a condition on doc_id, holds.

    For each language about ``sample`` texts at most are drawn by hash of doc_id, so that the
    fit costs the same at every size. Without any such text, no language is learned.
    """
    rows = (docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"), docs[lang].cast("string").alias("lang"))
            .where(use).where("lang is not null and text is not null"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(_NAMES), 0), bool))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(1_000_000 * min(1.0, sample / n)))])
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(languages) * (BUCKETS + len(_NAMES)), np.int64)
        for batch in batches:
            texts, kinds = batch.column(0).to_pylist(), np.array([languages.index(x) for x in batch.column(1).to_pylist()], np.int64)
            for start, end in runs(texts):
                words = _words(texts[start:end])
                of = kinds[start:end][words.owner] * (BUCKETS + len(_NAMES))
                seen += np.bincount(np.repeat(of, words.ends - words.starts) + words.buckets, minlength=len(seen))
                seen += np.bincount(of + BUCKETS + words.script, minlength=len(seen))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], names=["place", "n"])

    counts = np.zeros(len(languages) * (BUCKETS + len(_NAMES)))
    for place, n in drawn.select("text", "lang").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        counts[place] = n
    counts = counts.reshape(len(languages), -1).T
    trigrams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(0)).astype(np.float32),
                         scripts >= np.maximum(1, 0.01 * scripts.sum(0)))


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (doc_id, lang, share, spans) for every row; see ``LanguageModel.label``."""
    return map_texts(docs, text, [doc_id], "lang string, share double, spans array<struct<start:long,length:long,lang:string>>",
                     model.label, model.chars)


def documents_with_language(docs: DataFrame, model: LanguageModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """Return the rows, with all columns, of whose letters one language has at least the share ``least``."""
    def decide(texts: list[str | None]) -> list[bool]:
        names, shares, _ = model.label(texts)
        return [name != "und" and share >= least for name, share in zip(names, shares, strict=True)]

    return keep_texts(docs, text, decide, model.chars)
