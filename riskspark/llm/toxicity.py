"""Toxicity scores from a weighted lexicon learned from labelled texts.

Texts are folded first: case, look-alike letters of other alphabets and
digits that stand for letters all become plain letters, and all else a space. The
lexicon holds beginnings of words, and whole words, that toxic texts use far more
often than others. One Aho-Corasick automaton finds them all, together with
phrases in which clean texts use the same words, which excuse them. The weights
found, and their share of the text's length, give the score.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.batches import map_texts
from riskspark.session import ensure_checkpoint_dir

#: Labelled texts that the model is fitted on, about, at most.
SAMPLE = 20_000
#: Code points of a lexicon entry, with the space that ends a whole word.
SHORTEST, LONGEST = 3, 14
#: Clean texts that must use a phrase, and no toxic one, before it excuses a word.
EXCUSED = 3
#: Lexicon entries in a toxic text that explain its label.
EXPLAINED = 3
#: Terms that a task counts before it passes the counts on.
HELD = 500_000

#: Letters of other alphabets, and digits and signs, that pass for the Latin letter below them.
_SEEN = "авсԁеցһіјкӏмոорԛгѕтцѵԝхуᴢαβεικνορτυχωγηıł0134578@$€"
_READ = "abcdeghijklmnopqrstuvwxyzabeiknoptuxwynil" + "oieastbase"


class _Letters(dict):
    """The plain letter for each code point, worked out when first met."""

    def __init__(self, accents: bool):
        super().__init__()
        self.accents = accents

    def __missing__(self, code: int) -> str:
        bare = unicodedata.normalize("NFC" if self.accents else "NFKD", chr(code).lower())
        known = dict(zip(_SEEN, _READ, strict=True))
        self[code] = "".join(known.get(c, c if c.isalnum() else " ") for c in bare if not unicodedata.combining(c))
        return self[code]


_ACCENTED, _BARE = _Letters(True), _Letters(False)


def fold(text: str | None) -> str:
    """Return the words of a text in plain letters, with one space before, between and after them.

    Accents tell words of many languages apart, so they stay; after a bar, words that have
    any follow once more without them.
    """
    words = unicodedata.normalize("NFC", text or "").translate(_ACCENTED).split()
    accented = [] if all(map(str.isascii, words)) else [w.translate(_BARE) for w in words if not w.isascii()]
    return f" {' '.join([*words, '|', *accented] if accented else words)} "


@lru_cache(maxsize=4)
def _automaton(entries: tuple[tuple[str, float], ...], excuses: tuple[str, ...]) -> ahocorasick.Automaton | None:
    found = ahocorasick.Automaton()
    for entry, weight in entries:
        found.add_word(f" {entry}", (len(entry) + 1, weight))
    for phrase in excuses:
        found.add_word(f" {phrase} ", (len(phrase) + 2, None))
    if not len(found):
        return None
    found.make_automaton()
    return found


@dataclass
class ToxicityModel:
    """Lexicon entries with weights, phrases that excuse them, and the curve from weights to a score."""

    entries: tuple[tuple[str, float], ...] = ()
    excuses: tuple[str, ...] = ()
    curve: np.ndarray = field(default_factory=lambda: np.array([-30.0, 0.0, 0.0]))

    def matches(self, folded: str) -> dict[int, float]:
        """Return the weight of the words that lexicon entries begin, by place, without excused ones."""
        found, spans = {}, []
        automaton = _automaton(self.entries, self.excuses)
        for end, (size, weight) in automaton.iter(folded) if automaton else ():
            start = end + 1 - size
            if weight is None:
                spans.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        for first, last in spans:
            for start in [x for x in range(first, last) if folded[x] == " "]:
                found.pop(start, None)
        return found

    def weigh(self, text: str | None) -> tuple[float, float]:
        """Return the total weight found in a text, and that for each hundred words, on log scales."""
        folded = fold(text)
        total = sum(self.matches(folded).values())
        return np.log1p(total), np.log1p(100 * total / max(1, folded.partition("|")[0].count(" ") - 1))

    def score(self, texts: Sequence[str | None]) -> list[float]:
        """Return for each text how likely it is toxic, 0 to 1."""
        return _likely(np.array([self.weigh(x) for x in texts]).reshape(-1, 2), self.curve).tolist()


def _likely(values: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values @ curve[1:] + curve[0], -30, 30)))


def _fit_curve(values: np.ndarray, toxic: np.ndarray, decay: float = 0.01) -> np.ndarray:
    """Fit a logistic curve by Newton steps; more weight never lowers the score."""
    x = np.column_stack([np.ones(len(values)), values])
    for used in ([0, 1, 2], [0, 2], [0, 1], [0]):  # drop a slope that comes out negative
        w, part = np.zeros(3), x[:, used]
        for _ in range(50):
            p = _likely(values, w)
            slope = part.T @ (toxic - p) - decay * w[used]
            bend = (part * (p * (1 - p))[:, None]).T @ part + decay * np.eye(len(used))
            w[used] += np.clip(np.linalg.solve(bend, slope), -2, 2)
        if (w[1:] >= 0).all():
            break
    return w


def _beginnings(text: str | None) -> set[str]:
    """Return the beginnings of a text's words; one that ends in a space is a whole word."""
    words = {f"{w} " for w in fold(text).split()}
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _counts(clean: Counter, toxic: Counter) -> pa.RecordBatch:
    terms = list(clean.keys() | toxic.keys())
    return pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()),
                                       pa.array([clean[t] for t in terms], pa.int64())], names=["term", "toxic", "clean"])


def _count(rows: DataFrame, find) -> DataFrame:
    """Return (term, toxic, clean): how many texts of each kind have each term that ``find`` gives for a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for text, kind in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found[kind].update(find(text))
                if len(found[0]) + len(found[1]) > HELD:
                    yield _counts(*found)
                    found = Counter(), Counter()
        yield _counts(*found)

    counted = rows.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _surprise(toxic: float, clean: float, usual: float) -> float:
    """How unlikely it is, as a log, that texts with a term are so often toxic by chance."""
    share = toxic / max(1, toxic + clean)
    return -np.inf if share <= usual else toxic * np.log(share / usual) + (clean * np.log((1 - share) / (1 - usual)) if clean else 0.0)


def _choose_entries(rows: DataFrame, n_toxic: int, n_texts: int) -> tuple[tuple[str, float], ...]:
    """Choose terms that toxic texts favour beyond chance, the most telling first, none of which begins another.

    A text that has ``EXPLAINED`` chosen terms speaks for no further one. Else all rare words of
    a text with many copies would be chosen.
    """
    usual = n_toxic / n_texts
    counted = _count(rows, _beginnings).where("toxic > 1").checkpoint()
    least = float(np.log(max(2, counted.count())))
    told = counted.where((F.col("toxic") > max(0.5, usual) * (F.col("toxic") + F.col("clean")))).collect()
    ranked = sorted(((_surprise(r.toxic, r.clean, usual), len(r.term.rstrip()), -len(r.term), r.term, r.clean) for r in told), reverse=True)
    apart: dict[str, int] = {}
    begun: set[str] = set()
    for surprise, *_, term, clean in ranked:
        starts = [term[:n] for n in range(SHORTEST, len(term) + 1)]
        if surprise > least and term not in begun and not any(x in apart for x in starts):
            apart[term] = clean
            begun.update(starts)

    finder = ToxicityModel(tuple((term, float(i)) for i, term in enumerate(apart)))
    held = map_texts(rows.where("toxic = 1"), "text", ["toxic"], "terms array<int>",
                     lambda texts: [[sorted({int(i) for i in finder.matches(fold(x)).values()}) for x in texts]]).select("terms").toPandas()
    texts_with = [[] for _ in apart]
    for text, terms in enumerate(held.terms):
        for i in terms:
            texts_with[i].append(text)
    explained, chosen = np.zeros(len(held), int), []
    for (term, clean), texts in zip(apart.items(), texts_with):
        toxic = int((explained[texts] < EXPLAINED).sum())
        if _surprise(toxic, clean, usual) > least:
            explained[texts] += 1
            odds = (len(texts) + usual) / (clean + 1 - usual)
            chosen.append((term, float(np.log(odds * (1 - usual) / usual))))
    return tuple(sorted(chosen))


def learn_toxicity(docs: DataFrame, labels: DataFrame, use: Column, doc_id: str = "doc_id", text: str = "text",
                   toxic: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit the model on labelled documents for which ``use``, a condition on doc_id, holds.

    A sample by hash of about ``sample`` labels at most is used, which bounds the list of ids
    that is broadcast and the lexicon. Labels that are null are passed over. Without toxic
    texts, or without others, the lexicon is empty and every text scores the toxic share, 0 if there are none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    marked = labels.select(labels[doc_id].alias("doc_id"), labels[toxic].cast("int").alias("toxic")).where(use).where("toxic in (0, 1)")
    part = min(1.0, sample / max(1, marked.count()))
    marked = marked.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < int(1_000_000 * part))
    rows = docs.join(F.broadcast(marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))), "doc_id").checkpoint()
    n_texts, n_toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, n_texts):
        usual = n_toxic / max(1, n_texts)
        return ToxicityModel(curve=np.array([60.0 * usual - 30, 0.0, 0.0]))
    model = ToxicityModel(_choose_entries(rows, n_toxic, n_texts))

    def phrases(text: str | None) -> set[str]:
        """Each matched word with the word before it, and with the one after it."""
        folded = fold(text)
        found = set()
        for start in model.matches(folded):
            end = folded.index(" ", start + 1)
            before, after = folded.rfind(" ", 0, start), folded.find(" ", end + 1)
            found |= {folded[before + 1:end]} if before >= 0 else set()
            found |= {folded[start + 1:after]} if after >= 0 else set()
        return found

    excused = _count(rows, phrases).where((F.col("toxic") == 0) & (F.col("clean") >= EXCUSED)).select("term").collect()
    model.excuses = tuple(sorted(r.term for r in excused))
    weighed = map_texts(rows, "text", ["toxic"], "total double, dense double",
                        lambda texts: list(zip(*[model.weigh(x) for x in texts]))).toPandas()
    model.curve = _fit_curve(weighed[["total", "dense"]].to_numpy(), weighed.toxic.to_numpy())
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (doc_id, score) for every row; a null text is scored as an empty one."""
    return map_texts(docs, text, [doc_id], "score double", lambda texts: [model.score(texts)])
