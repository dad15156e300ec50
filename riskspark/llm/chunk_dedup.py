"""Remove passages that repeat, by content-defined chunks.

A gear rolling hash runs over the bytes of a text. A chunk ends before a word
where that hash is the lowest of the nearby words, so cuts depend on the text
around them only, and an insertion moves the cuts next to it and no others. Chunks are
matched by a 128-bit digest. The first of equal chunks, by doc_id and
position, stays; of the others, those that make up long enough runs are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.batches import map_texts
from riskspark.llm.hashing import IS_SPACE

#: A cut has the lowest hash among this many words on each side: chunks of about twice as many words.
RADIUS = 4
_GEAR = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return at each byte the gear hash of the 16 bytes that end there."""
    h = _GEAR[data]
    for k in (1, 2, 4, 8):
        h[k:] = h[k:] + (h[:-k] << np.uint32(k))
    return h


def chunk_starts(raw: bytes) -> np.ndarray:
    """Return where each chunk of a text begins; empty for an empty text."""
    data = np.frombuffer(raw, np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    space = IS_SPACE[data]
    words = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    h = gear_hashes(data)[words - 1].astype(np.int64)
    low = np.ones(len(h), bool)
    for k in range(1, RADIUS + 1):
        low[k:] &= h[k:] < h[:-k]
        low[:-k] &= h[:-k] <= h[k:]
    low[:RADIUS], low[len(low) - RADIUS:] = False, False
    return np.concatenate(([0], words[low]))


def _chunks(texts: list[str | None]) -> list[list]:
    found = []
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        starts = chunk_starts(raw).tolist()
        ends = (starts + [len(raw)])[1:]
        # white space at the end belongs to the gap, not to the passage
        digests = np.frombuffer(b"".join([xxhash.xxh3_128_digest(raw[a:b].rstrip()) for a, b in zip(starts, ends, strict=True)]), np.int64)
        found.append([{"start": a, "h1": x, "h2": y} for a, x, y in zip(starts, digests[::2].tolist(), digests[1::2].tolist(), strict=True)])
    return [found]


def repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (doc_id, starts): the byte offsets of chunks that occur earlier in the corpus."""
    chunks = (map_texts(docs, text, [doc_id], "chunks array<struct<start:int,h1:long,h2:long>>", _chunks)
              .select(F.col(doc_id).alias("doc_id"), F.explode("chunks").alias("c")).select("doc_id", "c.start", "c.h1", "c.h2"))
    first = (chunks.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return (chunks.join(first, ["h1", "h2"]).where(~F.struct("doc_id", "start").eqNullSafe(F.col("first")))
            .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))


def _removal(text: str, repeated: list[int], least_words: int) -> list[tuple[int, int]]:
    """Return the byte spans of runs of repeated chunks with at least ``least_words`` words."""
    raw = text.encode("utf-8", "surrogatepass")
    starts = chunk_starts(raw).tolist() + [len(raw)]
    repeated, spans, begin = set(repeated), [], None
    for start in starts:
        if start in repeated and start < len(raw):
            begin = start if begin is None else begin
        elif begin is not None:
            if len(raw[begin:start].split()) >= least_words:
                spans.append((begin, start))
            begin = None
    return spans


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 20) -> DataFrame:
    """Return ``docs`` with all columns and rows, its texts without repeated passages.

    A passage of ``least_words`` words or more, in whole chunks, stays only where it comes first. Up to
    a chunk at either end of a repeat stays. A text that repeats throughout becomes
    empty; a null text stays null, and so does every row with a null doc_id. Rows that share a doc_id
    are taken to hold the same text.
    """
    found = repeated_chunks(docs.where(docs[doc_id].isNotNull()), doc_id, text)
    named = found.select(F.col("doc_id").alias("repeats of"), F.col("starts").alias("repeats at"))
    joined = docs.join(named, docs[doc_id] == named["repeats of"], "left").drop("repeats of")
    return _edit(joined, docs, text, least_words)


def _edit(joined: DataFrame, docs: DataFrame, text: str, least_words: int) -> DataFrame:
    names = docs.columns
    at = names.index(text)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for body, repeated in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist(), strict=True):
                if body and repeated:
                    raw, kept, done = body.encode("utf-8", "surrogatepass"), [], 0
                    for start, end in _removal(body, repeated, least_words):
                        kept.append(raw[done:start])
                        done = end
                    body = b"".join(kept + [raw[done:]]).decode("utf-8", "surrogatepass") if done else body
                texts.append(body)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(rows, docs.schema)
