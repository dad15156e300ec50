"""Quality rules: counts of a text, then its divergence from language references.

A text that passes the counting rules is compared with references learned from
the whole corpus: for each language the shares of character classes, and those of
common short words and of all other words. The Jensen-Shannon distance to the nearest language decides;
each comparison is left out for texts too short to have a stable histogram.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.batches import map_texts
from riskspark.llm.hashing import shingle_hashes, word_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Class histograms of fewer characters decide nothing, nor do word histograms of fewer than MIN_WORDS words.
MIN_CHARS = 200
#: Common words that a text of its length should have fewer times than this are counted together.
MIN_EXPECTED = 5
#: Class histograms of short texts scatter more, so their limit is higher by CLASS_SLACK / characters.
MAX_CLASS_DISTANCE, CLASS_SLACK, MAX_WORD_DISTANCE = 0.14, 50, 0.2
#: Longest word, in bytes, that can be a common word, and how many each reference has.
COMMON_BYTES, COMMON_WORDS = 5, 100
#: References are kept for this many languages, those with most documents.
LANGUAGES = 200

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
CLASSES = ["lower", "upper", "digit", "space", "stop", "symbol", "beyond"]
_CLASS = np.full(256, 5, np.uint8)
_CLASS[[ord(c) for c in SPACES]] = 3
_CLASS[[ord(c) for c in ".,;:'\"?-()"]] = 4
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123] = 2, 1, 0
_CLASS[128:192], _CLASS[192:] = 7, 6  # 7: the further bytes of a character, not counted


def _classes(raw: bytes) -> np.ndarray:
    return np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=8)[:7]


def _distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2) of two histograms, 0 to 1."""
    p, q = p / max(p.sum(), 1e-12), q / max(q.sum(), 1e-12)
    middle = (p + q) / 2
    part = lambda x: float((x[x > 0] * np.log2(x[x > 0] / middle[x > 0])).sum())
    return max(0.0, (part(p) + part(q)) / 2) ** 0.5


def _is_word(word: bytes) -> bool:
    return all(97 <= c < 123 or c >= 128 for c in word)


class Judge:
    """Measures how far a text is from the nearest of some references."""

    def __init__(self, references: dict[str, dict[str, dict[str, int]]]):
        self.names = list(references)
        words = sorted({w for r in references.values() for w in r["word"]})
        self.place = {w.encode(): i for i, w in enumerate(words)}
        self.classes = np.array([[r["class"].get(c, 0) for c in CLASSES] for r in references.values()], float)
        self.words = np.array([[r["word"].get(w, 0) for w in words] for r in references.values()], float).reshape(len(references), len(words))
        self.others = np.array([r["all"]["words"] for r in references.values()], float) - self.words.sum(1)

    def distances(self, body: str) -> tuple[str | None, float | None, float | None]:
        """Return the nearest language and the distances by class and by word; None: too short to tell."""
        if not self.names or not body:
            return None, None, None
        raw = body.encode("utf-8", "surrogatepass")
        place = self.place
        words = raw.lower().split()
        seen = np.bincount([place[w] for w in words if w in place], minlength=len(place))
        classes = _classes(raw)
        by_class = [_distance(classes, c) for c in self.classes]
        near = int(np.argmax(self.words @ seen / self.words.sum(1).clip(1))) if seen.any() else int(np.argmin(by_class))
        return (self.names[near], by_class[near] if classes.sum() >= MIN_CHARS else None,
                self._word_distance(seen, len(words), near) if len(words) >= MIN_WORDS else None)

    def _word_distance(self, seen: np.ndarray, n: int, near: int) -> float:
        usual, others = self.words[near], self.others[near]
        often = usual * n >= MIN_EXPECTED * (usual.sum() + others)
        rarer = ~often & (usual > 0)
        counts = [*seen[often], seen[rarer].sum()]
        return _distance(np.array([*counts, n - sum(counts)]), np.array([*usual[often], usual[rarer].sum(), others]))

    @staticmethod
    def accepts(body: str, by_class: float | None, by_word: float | None) -> bool:
        return (by_class or 0) <= MAX_CLASS_DISTANCE + CLASS_SLACK / max(1, len(body)) and (by_word or 0) <= MAX_WORD_DISTANCE


def learn_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, dict[str, dict[str, int]]]:
    """Return for each language its counts of character classes and of common words.

    All texts with a language are read twice: the second time those far from every
    first reference are left out, so that junk does not shape what it is judged by.
    The result has at most ``LANGUAGES`` entries of ``COMMON_WORDS`` words each.
    """
    labelled = (docs.select(docs[lang].cast("string"), docs[text]).toDF("lang", "text")
                .where("lang is not null and text is not null"))
    return _learn(labelled, _learn(labelled, {}))


def _learn(labelled: DataFrame, before: dict) -> dict:
    judge = Judge(before)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, words, totals = {}, {}, Counter()
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if not judge.accepts(body, *judge.distances(body)[1:]):
                    continue
                raw = body.encode("utf-8", "surrogatepass")
                classes[name] = classes.get(name, 0) + _classes(raw)
                found = raw.lower().split()
                totals[name] += len(found)
                words.setdefault(name, Counter()).update([w for w in found if len(w) <= COMMON_BYTES])
        rows = [(k, "class", c, int(n)) for k, v in classes.items() for c, n in zip(CLASSES, v, strict=True)]
        rows += [(k, "word", w.decode("utf-8", "replace"), n) for k, v in words.items() for w, n in v.items() if _is_word(w)]
        rows += [(k, "all", "words", n) for k, n in totals.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.string(), pa.int64()))],
            names=["lang", "kind", "key", "n"])

    counts = (labelled.mapInArrow(count, "lang string, kind string, key string, n long")
              .groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")))
    largest = counts.where("kind = 'class'").groupBy("lang").agg(F.sum("n").alias("size")).orderBy(F.desc("size"), "lang").limit(LANGUAGES)
    top = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "key")
    rows = (counts.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= COMMON_WORDS)
            .join(largest, "lang").collect())
    found: dict[str, dict[str, dict[str, int]]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["kind"], r["rank"])):
        found.setdefault(r["lang"], {"class": {}, "word": {}, "all": {}})[r["kind"]][r["key"]] = r["n"]
    return found


def quality_rules(docs: DataFrame, references: dict, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return counts and verdict of each row's text; a null text counts as empty.

    Words are separated by ASCII white space. n_symbols counts the characters
    #*$%&|<>, n_dup_lines the lines with a word that equal an earlier line, and
    n_repeat_words the words that lie in a run of three words found more than
    once in the text. base_failed marks texts under 50 words or with over half
    of their words repeated. kept is false for those and for texts too far from
    every reference; without references the counting rules alone decide.
    """
    judge = Judge(references)

    def derive(texts: list[str | None]) -> list[list]:
        texts = [x or "" for x in texts]
        words, owner = word_hashes(texts)
        n_words = np.bincount(owner, minlength=len(texts))
        repeated = _repeated(words, owner, len(texts))
        rows = []
        for body, n, again in zip(texts, n_words.tolist(), repeated.tolist(), strict=True):
            lines = [x for x in body.split("\n") if x.strip(SPACES)]
            failed = n < MIN_WORDS or 100 * again > MAX_REPEATED_PERCENT * n
            lang, by_class, by_word = judge.distances(body)
            kept = not failed and judge.accepts(body, by_class, by_word)
            rows.append((n, len(body) - sum(map(body.count, SPACES)), sum(map(body.count, SYMBOLS)),
                         len(lines) - len(set(lines)), again, failed, kept, lang, by_class, by_word))
        return list(zip(*rows, strict=True))

    return map_texts(docs, text, [doc_id], "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                     "base_failed boolean, kept boolean, nearest string, class_distance double, word_distance double", derive)


def _repeated(words: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """Count for each text the words within runs of three words that it has twice or more."""
    if len(words) < 3:
        return np.zeros(n_texts, np.int64)
    full = np.flatnonzero(owner[2:] == owner[:-2])
    hashes, of = shingle_hashes(words, owner, n_texts, 3)
    hashes = hashes[np.bincount(owner, minlength=n_texts)[of] >= 3]
    _, which, times = np.unique(hashes ^ (owner[full].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[full[times[which] > 1] + k] = True
    return np.bincount(owner[covered], minlength=n_texts)
