"""Hard negatives: rows of another label that score nearly as high for an anchor as rows of its own.

Scores are inner products. Each candidate gets one more coordinate that brings all
vectors of a tree to the same length, so that the best scores are the nearest points
of a sphere. Cover trees over them bound the scores below each node by its centre and
covering radius. A search goes down level by level, skips nodes whose bounds miss all
wanted windows, and checks the leaves with the best bounds first, exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.session import ensure_checkpoint_dir

#: Candidates in a tree, about.
TREE = 8192
#: Points below which a node is not divided, and children of a node.
LEAF, CHILDREN = 128, 16
#: Vectors, about, among which the trees' middles are chosen, and how many there are at most.
SAMPLE, MIDDLES = 4096, 256
#: Anchors searched for in one pass over the trees, about; they are sent to all executors.
ANCHORS = 20_000
#: Anchors whose findings travel in one row.
SLICE = 256


def _matrix(vectors: Sequence[Sequence[float]], width: int | None = None) -> np.ndarray:
    """Return vectors as rows; shorter ones end in zeros, and ``width`` cuts or fills all."""
    width = max(map(len, vectors), default=0) if width is None else width
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:min(width, len(vector))] = vector[:width]
    return out


@dataclass
class CoverTree:
    """Points in leaf order, and nodes in order of their level.

    Node i covers ``points[starts[i]:ends[i]]``, all within angle ``radii[i]`` of its centre, and
    hangs on node ``parents[i]``.
    """

    points: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    length: float
    centres: np.ndarray
    radii: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    parents: np.ndarray
    levels: list[tuple[int, int]]

    @classmethod
    def over(cls, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> CoverTree:
        """Build a tree. A node's children are points far from each other, until all points lie within half its radius of one."""
        squares = (vectors ** 2).sum(1)
        length = float(np.sqrt(squares.max(initial=0.0)))
        raised = np.column_stack([vectors, np.sqrt(np.maximum(length ** 2 - squares, 0))])
        order = np.argsort(ids, kind="stable")
        nodes, levels = [(0, 0, len(order), -1)], []  # centre, start, end, parent
        centres, radii, level = [], [], 0
        while level < len(nodes):
            end = len(nodes)
            levels.append((level, end))
            for i in range(level, end):
                centre, start, stop, _ = nodes[i]
                held = order[start:stop]
                far = ((raised[held] - raised[centre]) ** 2).sum(1)
                centres.append(centre)
                radii.append(float(np.sqrt(far.max(initial=0.0))))
                if len(held) <= LEAF or radii[-1] <= 1e-9 * length:
                    continue
                least, nearest, chosen = far, np.zeros(len(held), int), [centre]
                while len(chosen) < CHILDREN and least.max() > (radii[-1] / 2) ** 2:
                    chosen.append(held[least.argmax()])
                    far = ((raised[held] - raised[chosen[-1]]) ** 2).sum(1)
                    nearest[far < least] = len(chosen) - 1
                    least = np.minimum(least, far)
                order[start:stop] = held[np.argsort(nearest, kind="stable")]
                for child, n in enumerate(np.bincount(nearest, minlength=len(chosen))):
                    if n:
                        nodes.append((chosen[child], start, start + int(n), i))
                        start += int(n)
            level = end
        _, starts, ends, parents = np.array(nodes).T
        angles = 2 * np.arcsin(np.clip(np.array(radii) / max(2 * length, 1e-300), 0, 1))
        return cls(vectors[order], ids[order], labels[order], length, vectors[centres], angles, starts, ends, parents, levels)

    def search(self, anchors: Anchors, low: np.ndarray, high: np.ndarray, same: bool, best: Best) -> None:
        """Put into ``best`` the highest scores of each anchor within each of its windows ``low`` to ``high``.

        Only candidates of the anchor's own label count if ``same``, only those of others if not.
        """
        asked = _matrix(anchors.vectors, self.points.shape[1]) if anchors.vectors.shape[1] != self.points.shape[1] else anchors.vectors
        scale = np.sqrt((anchors.vectors ** 2).sum(1)) * self.length
        upper = np.full((len(asked), len(self.starts)), -np.inf)
        lower = np.full_like(upper, np.inf)
        inner = np.zeros(len(self.starts), bool)
        inner[self.parents[1:]] = True

        def wanted(rows: np.ndarray, node: int) -> np.ndarray:
            """Those of ``rows`` for which some window meets the node's bounds above what is found already."""
            floor = np.maximum(low[rows], best.scores[rows, :, -1])
            return rows[((upper[rows, node, None] >= floor) & (lower[rows, node, None] <= high[rows])).any(1)]

        everyone = np.arange(len(asked))
        for first, end in self.levels:
            for node in range(first, end):
                rows = everyone if node == 0 else reached[self.parents[node]]
                if not len(rows):
                    reached[node] = rows
                    continue
                angle = np.arccos(np.clip(asked[rows] @ self.centres[node] / np.maximum(scale[rows], 1e-300), -1, 1))
                slack = 1e-6 * scale[rows]  # for rounding
                upper[rows, node] = scale[rows] * np.cos(np.maximum(angle - self.radii[node], 0)) + slack
                lower[rows, node] = scale[rows] * np.cos(np.minimum(angle + self.radii[node], np.pi)) - slack
                if node == 0:
                    reached = {}
                reached[node] = wanted(rows, node)
        leaves = [i for i in np.flatnonzero(~inner) if len(reached[i])]
        for node in sorted(leaves, key=lambda i: -upper[reached[i], i].max()):
            rows = wanted(reached[node], node)
            if len(rows):
                part = slice(self.starts[node], self.ends[node])
                fits = (self.labels[part] == anchors.labels[rows, None]) == same
                fits &= self.ids[part] != anchors.ids[rows, None]
                best.add(rows, np.where(fits, asked[rows] @ self.points[part].T, -np.inf), self.ids[part], low, high)


@dataclass
class Anchors:
    """Ids, labels and vectors of the rows searched for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


@dataclass
class Best:
    """The highest scores, and the ids that have them, for each anchor and window; smaller ids win ties."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def none(cls, anchors: int, windows: int, k: int) -> Best:
        return cls(np.full((anchors, windows, k), -np.inf), np.full((anchors, windows, k), np.iinfo(np.int64).max))

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Take in ``scores`` of ``rows`` for candidates ``ids``."""
        k = self.scores.shape[2]
        for w in range(self.scores.shape[1]):
            floor = np.maximum(low[rows, w], self.scores[rows, w, -1])[:, None]
            inside = (scores >= floor) & (scores <= high[rows, w, None]) & (scores > -np.inf)
            some = inside.any(1)
            if some.any():
                found = np.where(inside[some], scores[some], -np.inf)
                self.merge(rows[some], w, found, np.broadcast_to(ids, found.shape), k)

    def merge(self, rows: np.ndarray, w: int, scores: np.ndarray, ids: np.ndarray, k: int) -> None:
        """Keep the first k of what is known and what is new."""
        scores = np.concatenate([self.scores[rows, w], scores], 1)
        ids = np.where(scores > -np.inf, np.concatenate([self.ids[rows, w], ids], 1), np.iinfo(np.int64).max)
        first = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[rows, w], self.ids[rows, w] = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)


def _trees(rows: DataFrame, size: int) -> DataFrame:
    """Return cover trees, one a row, over all ``rows`` (id, label, vector).

    Rows are dealt to the nearest of a few middles, chosen far apart in a small sample, so that
    trees cover little space each; what lies around one middle is dealt over as many trees as it fills.
    """
    n = rows.count()
    n_middles = min(MIDDLES, -(-n // size))
    middles = np.zeros((1, 0))
    if n_middles > 1:
        drawn = rows.where(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1_000_000)) < max(1, 1_000_000 * SAMPLE // n)).select("vector").toPandas()
        sample = _matrix(drawn.vector)
        if len(sample):
            chosen, far = [0], ((sample - sample[0]) ** 2).sum(1)
            while len(chosen) < n_middles and far.max() > 0:
                chosen.append(int(far.argmax()))
                far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(1))
            middles = sample[chosen]

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector").to_pylist(), middles.shape[1])
            cells = ((middles ** 2).sum(1) - 2 * points @ middles.T).argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], names=[*batch.schema.names, "cell"])

    def build(table: pa.Table) -> pa.Table:
        tree = CoverTree.over(_matrix(table["vector"].to_pylist()), table["id"].to_numpy(), table["label"].to_numpy())
        return pa.table({"tree": pa.array([pickle.dumps(tree)], pa.binary())})

    dealt = rows.mapInArrow(near, "id long, label long, vector array<double>, cell int").checkpoint()
    parts = dealt.groupBy("cell").agg(F.ceil(F.count("*") / size).alias("parts"))  # a row for each middle
    dealt = dealt.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    return dealt.groupBy("cell", "part").applyInArrow(build, "tree binary").checkpoint()


def _search(trees: DataFrame, anchors: Anchors, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> DataFrame:
    """Return (anchor, scores, ids): for each anchor, by its place, and each window the k best of all trees, flat."""
    shape = (len(anchors.ids), low.shape[1], k)
    sent = trees.sparkSession.sparkContext.broadcast((anchors, low, high))
    packed = pa.schema([("slice", pa.int32()), ("best", pa.binary())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, seen = Best.none(*shape), False
        for batch in batches:
            for tree in batch.column("tree"):
                pickle.loads(tree.as_buffer()).search(*sent.value, same, best)
                seen = True
        if seen:
            for i in range(0, shape[0], SLICE):
                part = pickle.dumps((best.scores[i:i + SLICE], best.ids[i:i + SLICE]))
                yield pa.RecordBatch.from_arrays([pa.array([i // SLICE], pa.int32()), pa.array([part], pa.binary())], schema=packed)

    def merge(table: pa.Table) -> pa.Table:
        best = None
        for found in table["best"]:
            scores, ids = pickle.loads(found.as_buffer())
            best = best or Best.none(*scores.shape)
            for w in range(shape[1]):
                best.merge(np.arange(len(scores)), w, scores[:, w], ids[:, w], k)
        places = table["slice"][0].as_py() * SLICE + np.arange(len(best.ids))
        flat = lambda x: pa.array(list(x.reshape(len(x), -1)))
        return pa.table({"anchor": pa.array(places, pa.int64()), "scores": flat(best.scores), "ids": flat(best.ids)})

    return trees.mapInArrow(find, "slice int, best binary").groupBy("slice").applyInArrow(merge, "anchor long, scores array<double>, ids array<long>")


def hard_negatives(rows: DataFrame, is_anchor: Column, id: str = "vec_id", label: str = "label", vector: str = "embedding", positives: int = 5,
                   negatives: int = 5, least: float = 80, most: float = 100, size: int = TREE, anchors_at_once: int = ANCHORS) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows for which ``is_anchor`` holds. An anchor's positives are its best other
    rows of the same label; the negatives of each are the best rows of other labels that score
    ``least`` to ``most`` percent of what the positive does. Smaller ids win ties. Results are exact.

    Rows take no part if their id, label or vector is null or a component is null or not
    finite. Repeated rows count once. A shorter vector is read as if it ended in zeros.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(rows[id].cast("long").alias("id"), rows[label].cast("long").alias("label"), rows[vector].cast("array<double>").alias("vector"), is_anchor.alias("asks"))
    rows = rows.where("id is not null and label is not null and vector is not null").where(finite).distinct().checkpoint()
    # of equal vectors with one label, only the first few can be among the best
    alike = Window.partitionBy("vector", "label").orderBy("id")
    first = rows.drop("asks").withColumn("place", F.row_number().over(alike)).where(F.col("place") <= max(positives + 1, negatives)).drop("place")
    trees = _trees(first, size)

    asking = rows.where("asks").drop("asks")
    passes = -(-asking.count() // anchors_at_once)
    found = []
    for i in range(passes):
        block = asking.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(passes)) == i).toPandas()
        if len(block):
            found.append(_mine(trees, Anchors(block.id.to_numpy(), block.label.to_numpy(), _matrix(block.vector)), positives, negatives, least, most).checkpoint())
    none = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    return reduce(DataFrame.unionByName, found, none)


def _mine(trees: DataFrame, anchors: Anchors, positives: int, negatives: int, least: float, most: float) -> DataFrame:
    """Find the positives of one pass's anchors, then the negatives below each."""
    n = len(anchors.ids)
    ends = np.full((n, 1), np.inf)
    held = _search(trees, anchors, -ends, ends, True, positives).toPandas()
    scores, ids = np.full((n, positives), -np.inf), np.zeros((n, positives), np.int64)
    scores[held.anchor], ids[held.anchor] = np.stack(held.scores), np.stack(held.ids)
    known = scores > -np.inf
    low, high = np.where(known, scores * least / 100, np.inf), np.where(known, scores * most / 100, -np.inf)
    below = _search(trees, anchors, low, high, False, negatives)
    sent = trees.sparkSession.sparkContext.broadcast((anchors.ids, ids, scores))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, ids, scores = sent.value
        for batch in batches:
            places = batch.column("anchor").to_numpy()
            shape = (len(places), positives, negatives)
            found = np.array(batch.column("scores").to_pylist()).reshape(shape)
            a, p, rank = np.nonzero(found > -np.inf)
            other = np.array(batch.column("ids").to_pylist(), np.int64).reshape(shape)
            at = places[a]
            yield pa.RecordBatch.from_pydict({
                "anchor_id": names[at], "positive_id": ids[at, p], "rank": (rank + 1).astype(np.int32), "negative_id": other[a, p, rank],
                "positive_score": scores[at, p], "negative_score": found[a, p, rank]})

    return below.mapInArrow(rows, "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
