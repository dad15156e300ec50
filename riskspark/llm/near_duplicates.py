"""Exact Jaccard self-join of documents on word shingles, by grouped prefixes.

Two documents link when their sets of shingles have a Jaccard similarity of at
least ``percent`` / 100. Such sets share a shingle among the few that come
first in a common order (their prefixes), which puts frequent shingles last:

1. Documents with equal sets become one class, and classes with equal prefixes
   and sizes one group; only groups are indexed by the shingles of their prefixes.
2. Groups that share one are expanded to their classes. These are compared by size and by a sketch that
   counts shingles in 128 bins, whose distance never exceeds the number of shingles in which
   two sets differ, so it drops no pair that links.
3. The pairs left are verified on their whole sets.

The result names connected components, not pairs, so pairs that could only link
classes already connected are not needed. A first pass proposes for each class its nearest
one within blocks of a list; a second one proposes every pair that may still
join two components. Work in a list of n classes is thus about n times the
block, plus n times the classes that stayed apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.batches import map_texts, runs
from riskspark.llm.components import connected_components
from riskspark.llm.hashing import mix, shingle_hashes, word_hashes
from riskspark.session import ensure_checkpoint_dir

BUCKETS = 1 << 22
#: Rows of the table of frequent shingles, at most.
COMMON = 1 << 16
BLOCK = 256
#: Bins of the sketch; the more there are, the longer the texts that it tells apart.
BINS = 128
#: Bits of the filter that tells which texts are read again; 64 are in each of its rows.
SLOTS = 1 << 26


def _sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingle hashes."""
    hashes, owner = word_hashes([x or "" for x in texts], fold_case=True)
    shingles, owner = shingle_hashes(hashes, owner, len(texts), words)
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    return [np.unique(x) for x in np.split(shingles, ends[:-1])]


def _digest(found: np.ndarray, salt: int) -> int:
    return int(mix(found ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64))


def _common_shingles(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """Return for each hash bucket a level from 0 (rare) to 31 (most frequent).

    Every partition reports the buckets that stand out in it; their sums only
    set the order of shingles, which any fixed order may be, so they need not
    be exact.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for start, end in runs([x or "" for x in texts]):
                for found in _sets(texts[start:end], words):
                    np.add.at(seen, (found >> np.uint64(42)).astype(np.int64), 1)
        often = np.flatnonzero(seen > 8 + 8 * seen.mean())
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(seen[often])], names=["bucket", "n"])

    top = (docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "bucket").limit(COMMON).collect())
    levels = np.zeros(BUCKETS, np.uint8)
    for bucket, n in top:
        levels[bucket] = min(31, int(n).bit_length())
    return levels


def _sketches(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """Return a row for each document: set size, digest, prefix and sketch."""
    levels = _common_shingles(docs, text, words)

    def sketch(texts: list[str | None]) -> list[list]:
        rows = []
        for found in _sets(texts, words):
            n = len(found)
            prefix, bits = None, None
            needed = -(-percent * n // 100)
            if 100 * n >= percent * (n + 1):  # else not even a set of one more shingle is similar enough
                order = (levels[found >> np.uint64(42)].astype(np.uint64) << np.uint64(58)) | (found >> np.uint64(6))
                prefix = np.sort(order)[:n - needed + 1].astype(np.int64)
                bits = np.bincount((found % np.uint64(BINS)).astype(np.int64), minlength=BINS).astype(np.uint8).tobytes()
            rows.append((n, _digest(found, 1), _digest(found, 2), prefix, bits))
        return list(zip(*rows, strict=True))

    return map_texts(docs, text, [doc_id], "size long, d1 long, d2 long, prefix array<long>, bits binary", sketch)


def _nearest(members: DataFrame, percent: int, every: bool) -> DataFrame:
    """Return pairs (a, b) of members of one list that may link and have unlike components.

    ``members`` has list, node, size, component and bits. With ``every`` all such
    pairs are returned, else one for each member at most, that of least distance.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            lists, node, size, component = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            bits = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, BINS)
            now = [lists, node, size, component, bits]
            old = 0
            if held is not None:
                old = len(held[0])
                now = [np.concatenate(x) for x in zip(held, now, strict=True)]
            lists, node, size, component, bits = now
            best, partner = np.full(len(lists), 1 << 30), np.full(len(lists), -1)
            found_a, found_b = [], []
            lag = 1
            while lag < len(lists):
                a = np.arange(max(old, lag), len(lists))
                a = a[lists[a] == lists[a - lag]]
                if not len(a):
                    break
                b = a - lag
                fits = (component[a] != component[b]) & (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
                a, b = a[fits], b[fits]
                more = bits[a] - bits[b]  # counts are kept modulo 256, and so are their differences
                apart = np.minimum(more, -more).sum(1, dtype=np.int64)
                fits = apart * (100 + percent) <= (100 - percent) * (size[a] + size[b])
                a, b, apart = a[fits], b[fits], apart[fits]
                if every:
                    found_a.append(node[a])
                    found_b.append(node[b])
                else:
                    nearer = apart < best[a]
                    best[a[nearer]], partner[a[nearer]] = apart[nearer], b[nearer]
                lag += 1
            if not every:
                a = np.flatnonzero(partner >= 0)
                found_a, found_b = [node[a]], [node[partner[a]]]
            if found_a:
                a, b = np.concatenate(found_a), np.concatenate(found_b)
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])
            if len(lists):
                last = np.searchsorted(lists, lists[-1]) if (np.diff(lists) >= 0).all() else np.flatnonzero(lists != lists[-1]).max(initial=-1) + 1
                held = [x[last:] for x in now]

    dealt = members.repartition("list").sortWithinPartitions("list", F.xxhash64("node"), "node")
    return dealt.select("list", "node", "size", "component", "bits").mapInArrow(pairs, "a long, b long").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Return the pairs whose whole sets are similar enough.

    A wider sketch first rules out most unlike pairs of long texts, so that few whole sets move.
    """
    def wide(found: np.ndarray) -> bytes:
        odd = np.bincount((found & np.uint64(8191)).astype(np.int64), minlength=8192) & 1 == 1
        return np.concatenate(([len(found)], np.packbits(odd).view(np.int64))).tobytes()

    def may_link(x: np.ndarray, y: np.ndarray) -> bool:
        apart = int(np.bitwise_count(x[1:] ^ y[1:]).sum())
        return apart * (100 + percent) <= (100 - percent) * int(x[0] + y[0])

    def links(x: np.ndarray, y: np.ndarray) -> bool:
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= percent * (len(x) + len(y) - both)

    near = _compared(pairs, _of_ends(docs, pairs, words, wide), may_link).checkpoint()
    return _compared(near, _of_ends(docs, near, words, np.ndarray.tobytes), links)


def _compared(pairs: DataFrame, traits: DataFrame, keep: Callable[[np.ndarray, np.ndarray], bool]) -> DataFrame:
    """Return the pairs for which ``keep`` holds of the traits of both ends."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = lambda i: (np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(i))
            yield batch.filter(pa.array([keep(x, y) for x, y in zip(read(2), read(3), strict=True)], pa.bool_())).select([0, 1])

    return (pairs.join(traits.select(F.col("node").alias("a"), F.col("trait").alias("x")), "a")
            .join(traits.select(F.col("node").alias("b"), F.col("trait").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(kept, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id), a row for each row of ``docs``.

    Words are separated by ASCII white space and compared with A-Z lowered. A text of
    fewer than ``words`` words has its whole sequence as its one shingle. A null text, or one
    without words, links with nothing and is a component of its own. component_id is the smallest
    doc_id that links lead to. Doc_ids are integers; rows that share one are
    taken as one document, and rows with a null one neither link others nor are named.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    sketches = _sketches(docs, "doc_id", "text", words, percent).checkpoint()
    key = ["size", "d1", "d2"]
    classes = (sketches.where("size > 0").groupBy(*key)
               .agg(F.min("doc_id").alias("node"), F.first("prefix").alias("prefix"), F.first("bits").alias("bits"))
               .where("node is not null").checkpoint())

    able = classes.where("prefix is not null").withColumn("group", F.xxhash64("prefix", "size"))
    groups = able.groupBy("group").agg(F.first("prefix").alias("prefix"), F.first("size").alias("size"), F.count("*").alias("members"))
    index = groups.select("group", "size", "members", F.explode("prefix").alias("list"))
    # most lists hold two classes, and those of unlike sizes end here
    shared = (index.groupBy("list").agg(F.sum("members").alias("n"), F.min("size").alias("low"), F.max("size").alias("high"))
              .where("n > 1").where((F.col("n") > 2) | (100 * F.col("low") >= percent * F.col("high"))))
    lists = index.join(shared, "list").select("list", "group", "n")
    members = lists.join(able.select("group", "node"), "group").drop("group").checkpoint()
    traits = able.select("node", "size", "bits")

    block = F.pmod(F.xxhash64("node", "list"), F.ceil(F.col("n") / BLOCK))
    blocks = members.select(F.xxhash64("list", block).alias("list"), "node", F.col("node").alias("component"))
    first = _nearest(blocks.join(traits, "node"), percent, every=False).checkpoint()
    links = _verified(first, docs, words, percent).checkpoint()
    joined = connected_components(links)

    apart = _still_apart(members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    second = _nearest(apart.join(traits, "node"), percent, every=True).join(first, ["a", "b"], "left_anti")
    second = second.checkpoint()
    if not second.isEmpty():
        joined = connected_components(links.unionByName(_verified(second, docs, words, percent)))

    named = classes.join(joined, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id"))
    return sketches.join(named, key, "left").select(
        F.col("doc_id").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Return ``docs`` with all columns, but of each component only the rows with its smallest doc_id."""
    found = near_duplicates(docs, doc_id, text, words, percent)
    copies = found.where(F.col("component_id") != F.col(doc_id)).select(F.col(doc_id).alias("copy of another")).distinct()
    return docs.join(copies, docs[doc_id] == copies["copy of another"], "left_anti")


def _of_ends(docs: DataFrame, pairs: DataFrame, words: int, trait: Callable[[np.ndarray], bytes]) -> DataFrame:
    """Return (node, trait) of the shingles of each end of ``pairs``, reading their texts again.

    A broadcast filter of at most ``SLOTS`` bits leaves out most other texts; the few
    that pass it find no pair later.
    """
    def placed(df: DataFrame, node: str) -> DataFrame:
        slot = F.pmod(F.xxhash64(node), F.lit(SLOTS))
        return df.withColumn("slot", slot).withColumns({"row": F.expr("slot div 64"), "bit": F.expr("shiftleft(1L, cast(slot % 64 AS int))")})

    ends = placed(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node")
    asked = ends.groupBy("row").agg(F.bit_or("bit").alias("bits"))
    near = placed(docs, "doc_id").join(F.broadcast(asked), "row").where(F.col("bits").bitwiseAND(F.col("bit")) != 0)
    return map_texts(near, "text", ["doc_id"], "trait binary",
                     lambda texts: [[trait(x) for x in _sets(texts, words)]]).withColumnRenamed("doc_id", "node").checkpoint()


def _still_apart(members: DataFrame) -> DataFrame:
    """Return the lists that hold several components, dealt into bounded lists.

    Each class outside a long list's largest component meets every other class of
    that list in one of the new lists.
    """
    counts = members.groupBy("list", "component").agg(F.count("*").alias("k"))
    split = (counts.groupBy("list").agg(F.sum("k").alias("m"), F.max_by("component", "k").alias("main"), F.max("k").alias("most"))
             .where("most < m"))
    rows = members.drop("n").join(split, "list")
    blocks, parts = F.ceil(F.col("m") / BLOCK), F.ceil((F.col("m") - F.col("most")) / BLOCK)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    place = F.xxhash64("node", "list")
    everyone = rows.withColumn("part", each(parts)).withColumn("block", F.pmod(place, blocks))
    others = (rows.where((F.col("component") != F.col("main")) & (F.col("m") > BLOCK))
              .withColumn("block", each(blocks)).withColumn("part", F.pmod(place, parts)))
    return (everyone.unionByName(others)
            .select(F.xxhash64("list", "block", "part").alias("list"), "node", "component").distinct())
