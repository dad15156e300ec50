"""Quality classifier learned from trusted good texts and unlabelled web text.

No text is taken as a bad example. A linear model over binned text statistics
minimises the non-negative unbiased risk for positive-unlabelled data: the risk
of the positives plus that of the unlabelled texts taken as negative, less the
share that good texts among them cause, which is never let below zero. That
share needs the part of good texts on the web, which is estimated first from
where positives are densest among the scores of a plain classifier.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.batches import keep_texts, map_texts
from riskspark.llm.hashing import IS_SPACE

#: Texts of each kind that the model is fitted on, about, at most.
SAMPLE = 20_000
BINS = 12

_KIND = np.full(256, 5, np.uint8)
_KIND[IS_SPACE] = 0
_KIND[97:123], _KIND[128:] = 1, 1
_KIND[65:91], _KIND[48:58] = 2, 3
_KIND[[ord(c) for c in ".,;:'\"?-()"]] = 4


def text_statistics(text: str | None) -> list[float]:
    """Return shares and means that describe how a text is written; all 0 if it is empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * 12
    n, size = len(words), len(raw)
    kinds = np.bincount(_KIND[np.frombuffer(raw, np.uint8)], minlength=6) / size
    return [*kinds[1:].tolist(),
            len(set(words)) / n ** 0.9,
            sum(a == b for a, b in zip(words, words[1:])) / n,
            (size - raw.count(b" ")) / n,
            raw.count(b".") / n,
            raw.count(b"\n") / n,
            sum(len(w) == 1 for w in words) / n,
            min(n, 1000) / 1000]


@dataclass
class QualityModel:
    """Bin edges for each statistic, a weight for each bin, and the estimated share of good texts."""

    edges: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, texts: list[str | None]) -> list[float]:
        """Return for each text how likely it is good, 0 to 1."""
        return _sigmoid(_binned(np.array([text_statistics(x) for x in texts]), self.edges) @ self.weights).tolist()


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _binned(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One column for each bin of each statistic, and one that is always 1."""
    n, m = values.shape
    out = np.zeros((n, m * BINS + 1), np.float32)
    for j in range(m):
        out[np.arange(n), j * BINS + np.searchsorted(edges[j], values[:, j], "right")] = 1
    out[:, -1] = 1
    return out


def _descend(gradient, size: int, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Minimise by Adam from zero."""
    w, m, v = np.zeros((3, size), np.float32)  # like the bins, which a product then needs not convert
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def fit(positive: np.ndarray, unlabelled: np.ndarray, decay: float = 1e-3) -> QualityModel:
    """Fit the model to the statistics of good and of unlabelled texts; without either, every text scores 0.5."""
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros((12, BINS - 1)), np.zeros(12 * BINS + 1, np.float32), 0.5)
    both = np.concatenate([positive, unlabelled])
    edges = np.quantile(both, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    p, u = _binned(positive, edges), _binned(unlabelled, edges)

    halves = [(p[::2], u[::2], p[1::2], u[1::2]), (p[1::2], u[1::2], p[::2], u[::2])] if min(len(p), len(u)) > 1 else [(p, u, p, u)]
    shares = []
    for p1, u1, p2, u2 in halves:  # a classifier tells the texts that it was fitted on apart too well
        plain = _descend(lambda w, p1=p1, u1=u1: -(p1.T @ (1 - _sigmoid(p1 @ w))) / len(p1) + (u1.T @ _sigmoid(u1 @ w)) / len(u1) + decay * w, p.shape[1])
        shares.append(_share_of_good(p2 @ plain, u2 @ plain))
    prior = float(np.mean(shares))

    def gradient(w: np.ndarray) -> np.ndarray:
        """Of the risk under the sigmoid loss."""
        sp, su = _sigmoid(p @ w), _sigmoid(u @ w)
        slope = prior * (p.T @ (sp * (1 - sp))) / len(p)
        taken_as_bad = (u.T @ (su * (1 - su))) / len(u) - slope
        return (taken_as_bad - slope if su.mean() >= prior * sp.mean() else -taken_as_bad) + decay * w

    return QualityModel(edges, _descend(gradient, p.shape[1]), prior)


def _share_of_good(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the share of good texts among the unlabelled.

    Above any score, the unlabelled texts hold at least that share of the part
    of positives found there; the tightest such bound is taken, with room for chance.
    """
    cuts = np.quantile(positive, np.linspace(0.02, 0.9, 45))
    above = lambda x: np.maximum(1, len(x) - np.searchsorted(np.sort(x), cuts, "left")) / len(x)
    noise = np.sqrt(np.log(20) / 2) * (len(positive) ** -0.5 + len(unlabelled) ** -0.5)
    best = int(np.argmin((above(unlabelled) + noise) / above(positive)))
    return float(np.clip(above(unlabelled)[best] / above(positive)[best], 0.01, 0.99))


def learn_quality(docs: DataFrame, labels: DataFrame, use: Column, doc_id: str = "doc_id", text: str = "text",
                  good: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Fit the model on documents for which ``use``, a condition on doc_id, holds.

    Good texts are those whose label ``good`` is 1, unlabelled ones are drawn from all
    documents; no other label is read. Both are samples by hash of about ``sample`` rows
    at most, which bounds what is gathered here and the list of ids that is broadcast.
    """
    docs = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).where(use)
    trusted = labels.select(labels[doc_id].alias("doc_id"), labels[good].alias("good")).where(use).where("good = 1")
    drawn = lambda rows, salt: rows.where(
        F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample / max(1, rows.select("doc_id").count()))))
    near = docs.join(F.broadcast(drawn(trusted, 1).select("doc_id").distinct()), "doc_id", "left_semi").withColumn("kind", F.lit(1))
    rows = near.unionByName(drawn(docs, 2).withColumn("kind", F.lit(0)))
    found = map_texts(rows, "text", ["kind"], "statistics array<double>", lambda texts: [[text_statistics(x) for x in texts]]).toPandas()
    part = lambda k: np.array(found.statistics[found.kind == k].tolist()).reshape(-1, 12)
    return fit(part(1), part(0))


def quality_scores(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (doc_id, score) for every row; a null text is scored as an empty one."""
    return map_texts(docs, text, [doc_id], "score double", lambda texts: [model.score(texts)])


def good_documents(docs: DataFrame, model: QualityModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """Return the rows whose text scores ``least`` or more, with all columns."""
    return keep_texts(docs, text, lambda texts: [x >= least for x in model.score(texts)])
