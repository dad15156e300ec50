"""Pack documents into fixed windows of tokens, next to documents on like subjects.

Documents are first ordered by the terms that set them most apart from the whole corpus, so that like
ones lie together wherever they were stored. Each task then takes its part of that order in shards of bounded
size and builds a BM25 inverted index of each. The next document that is not yet used seeds a window; the index returns
its nearest unused neighbours, which fill the window in that order. The one that
crosses the end is cut there and seeds the next window. So only the last window
of a shard is not full, and that one is cut into windows whose lengths are powers of two.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riskspark.llm.batches import map_texts
from riskspark.session import ensure_checkpoint_dir

WINDOW = 4096
END_OF_DOCUMENT = 2
#: Tokens of a shard, about; a longer document is a shard of its own.
SHARD = 3_000_000
#: Words whose tokens each worker remembers.
REMEMBERED = 400_000
K1, B = 1.2, 0.75
#: Terms in more than one of so many documents of a shard are stored as rows.
OFTEN = 16
#: Terms by which documents are ordered, those that count most first.
SUBJECT_TERMS = 4
#: Code points among which words are read quickly: ASCII, Latin, Greek and Cyrillic.
SIMPLE = range(0x21, 0x7F), range(0xC0, 0x250), range(0x370, 0x530)
#: Characters that split() takes for white space and tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordTokens:
    """Token ids of texts, put together from those of their words.

    For tokenizers that drop white space, lower case, split words by a pattern and then merge the bytes of each part,
    whose last one is marked. Words that a worker meets for the first time are merged together,
    by tiktoken: a space after each part is the mark, and merging it into the byte before comes first.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        added = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)", re.IGNORECASE)
        settings = json.loads(self.tokenizer.to_str())
        end = settings["model"].get("end_of_word_suffix")
        if not end or self._encode("a ." * 2) != (self._encode("a") + self._encode(".")) * 2:
            raise ValueError("packing needs a tokenizer that drops white space and marks the ends of words")

        # letters and signs that the tokenizer only lowers, whatever stands beside them; the lower case of sigma depends on that
        lowered = [x for x in map(chr, chain(*SIMPLE)) if len(x.lower()) == 1 and x != "Σ" and not unicodedata.combining(x)
                   and self.tokenizer.normalizer.normalize_str(x) == x.lower()]
        self.simple = re.compile("[" + re.escape("".join(lowered)) + "]+")
        self.parts = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")

        byte_of = _byte_letters()
        raw = lambda token: bytes(map(byte_of.get, token.removesuffix(end))) + b" " * token.endswith(end)
        single = [bytes([b]) for b in range(256)]
        ranks = dict.fromkeys(single + [b + b" " for b in single] + [raw(a + b) for a, b in settings["model"]["merges"]])
        ranks = {token: i for i, token in enumerate(ranks)}
        self.ids = np.zeros(len(ranks), "<u4")
        for token, i in settings["model"]["vocab"].items():
            self.ids[ranks[raw(token)]] = i
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.between = ranks[b"\n "]

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        if len(self.known) >= REMEMBERED:  # keep the last words and drop those before them
            self.before, self.known = self.known, {}
        again = words & self.before.keys()
        self.known.update((w, self.before[w]) for w in again)
        simple = []
        for word in words - again:
            if self.simple.fullmatch(word):
                simple.append(word)
            else:
                self.known[word] = self._encode(word)
        if simple:
            parts = self.parts.findall("\n".join(simple).lower())
            found = self.merges.encode_to_numpy(" ".join(parts) + " ", disallowed_special=())
            ends = np.append(np.flatnonzero(found == self.between), len(found)).tolist()
            raw, start = self.ids[found].tobytes(), 0
            for word, end in zip(simple, ends, strict=True):
                self.known[word] = raw[4 * start:4 * end]
                start = end + 1

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Return each text's ids and the one that ends a document."""
        # the words alone of a text with separators or special tokens may give other ids
        whole = {i: x for i, x in enumerate(texts) if x and (any(c in x for c in SEPARATORS) or self.added.search(x))}
        words = pc.utf8_split_whitespace(pa.array(["" if i in whole else x or "" for i, x in enumerate(texts)], pa.string()))
        flat = words.flatten().dictionary_encode()
        distinct, word = flat.dictionary.to_numpy(zero_copy_only=False).tolist(), flat.indices.to_numpy()
        new = set(distinct).difference(self.known)
        if new:
            self._learn(set(distinct) if len(self.known) >= REMEMBERED else new)
        found = list(map(self.known.__getitem__, distinct))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        ends = np.cumsum(sizes[word])
        ids = np.frombuffer(b"".join(found), "<u4")[ragged(starts[word], sizes[word])]
        bounds = np.concatenate(([0], ends))[words.offsets.to_numpy()]
        last = np.array([END_OF_DOCUMENT], "<u4")
        return [np.concatenate((np.frombuffer(self._encode(whole[i]), "<u4") if i in whole else ids[start:end], last))
                for i, (start, end) in enumerate(pairwise(bounds.tolist()))]


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the positions of consecutive runs, each from its start on."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _byte_letters() -> dict[str, int]:
    """Return the byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 letters stand for themselves, and those from U+0100 on for the other bytes in order.
    """
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    other = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def _rarity(spread: np.ndarray, docs: int) -> np.ndarray:
    return np.log1p((docs - spread + 0.5) / (spread + 0.5))


class Index:
    """BM25 scores of a shard's documents, by inverted lists of token ids.

    ``rarity`` has the weight of each id in the whole corpus; without it the shard is the corpus.
    """

    def __init__(self, ids: list[np.ndarray], rarity: np.ndarray | None = None):
        sizes = np.array([len(x) for x in ids])
        pairs = np.repeat(np.arange(len(ids)), sizes).astype(np.int64) | (np.concatenate(ids).astype(np.int64) << 32)
        pairs, times = np.unique(pairs, return_counts=True)
        terms, docs = pairs >> 32, pairs & 0xFFFFFFFF
        self.terms, self.starts, self.spread = np.unique(terms, return_index=True, return_counts=True)
        weight = _rarity(self.spread, len(ids)) if rarity is None else rarity[self.terms]
        gain = np.repeat(weight, self.spread) * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[docs] / sizes.mean()))
        self.size = len(ids)
        # a term of many documents has a row with a gain for each, which is added up faster than a list
        often = self.spread * OFTEN > self.size
        self.row = np.where(often, np.cumsum(often) - 1, -1)
        listed = np.repeat(self.row, self.spread)
        self.rows = np.zeros((np.count_nonzero(often), self.size), np.float32)
        self.rows[listed[listed >= 0], docs[listed >= 0]] = gain[listed >= 0]
        self.docs, self.gain = docs, gain

    def neighbours(self, ids: np.ndarray, unused: np.ndarray) -> np.ndarray:
        """Return the unused documents that share terms with ``ids``, best first."""
        asked = np.zeros(max(self.terms[-1], ids.max()) + 1, bool)
        asked[ids] = True
        at = np.flatnonzero(asked[self.terms] & (self.spread > 1))
        rows, at = self.row[at], at[self.row[at] < 0]
        lists = ragged(self.starts[at], self.spread[at])
        scores = np.bincount(self.docs[lists], self.gain[lists], self.size).astype(float)
        for row in rows[rows >= 0]:
            scores += self.rows[row]
        scores *= unused
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def pack_shard(ids: list[np.ndarray], window: int = WINDOW, rarity: np.ndarray | None = None) -> list[tuple[int, int, int, int, int]]:
    """Return pieces (document, start, length, sequence, offset); each token lies in one piece."""
    index, unused = Index(ids, rarity), np.ones(len(ids), bool)
    pieces, sequence, filled, seed = [], 0, 0, 0
    queue: list[int] = []
    total = sum(map(len, ids))
    room, placed = _next_window(total, window), 0
    while placed < total:
        while queue and not unused[queue[-1]]:
            queue.pop()
        if queue:
            doc = queue.pop()
        else:
            while not unused[seed]:
                seed += 1
            doc = seed
        unused[doc] = False
        start = 0
        while start < len(ids[doc]):
            if filled == 0 and len(ids[doc]) - start <= room:  # a new window that its seed does not overflow
                queue = index.neighbours(ids[doc][start:], unused)[::-1].tolist()
            length = min(room - filled, len(ids[doc]) - start)
            pieces.append((doc, start, length, sequence, filled))
            start, filled, placed = start + length, filled + length, placed + length
            if filled == room:
                sequence, filled, room = sequence + 1, 0, _next_window(total - placed, window)
    return pieces


def _next_window(left: int, window: int) -> int:
    return window if left >= window else 1 << max(0, left.bit_length() - 1)


def corpus_rarity(encoded: DataFrame) -> np.ndarray:
    """Return the BM25 weight of each token id over all rows of ``encoded``; 0 for ids of one document only."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, docs = np.zeros(0, np.int64), 0
        for batch in batches:
            for ids in _read(batch.column(1)):
                found = np.unique(ids)
                if found[-1] >= len(seen):
                    seen = np.pad(seen, (0, int(found[-1]) + 1 - len(seen)))
                seen[found] += 1
                docs += 1
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *terms]), pa.array([docs, *seen[terms]])], names=["term", "n"])

    counts = dict(encoded.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    docs = counts.pop(-1, 0)
    spread = np.zeros(max(counts, default=0) + 1)
    spread[list(counts)] = list(counts.values())
    return np.where(spread > 1, _rarity(spread, docs), 0)


def subject(ids: np.ndarray, rarity: np.ndarray) -> bytes:
    """Return the terms that count most in a document, as bytes in order of their weight."""
    terms, times = np.unique(ids, return_counts=True)
    weight = rarity[terms] * times / (times + K1)
    return terms[np.argsort(-weight, kind="stable")[:SUBJECT_TERMS]].astype(">u4").tobytes()


def by_subject(encoded: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Order documents by subject over all partitions; one subject may fill several."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([subject(ids, rarity) for ids in _read(batch.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=["doc", "ids", "subject"])

    named = encoded.mapInArrow(name, T.StructType([*encoded.schema.fields, T.StructField("subject", T.BinaryType())]))
    order = ["subject", F.xxhash64("doc")]
    return named.repartitionByRange(*order).sortWithinPartitions(*order).select("doc", "ids")


def _stored(ids: np.ndarray) -> bytes:
    """Return ids in two bytes each if they fit, else four, and that number after them."""
    kept = ids.astype("<u2") if ids.max() < 1 << 16 else ids
    return kept.tobytes() + bytes([kept.itemsize])


def _read(column: pa.Array) -> Iterator[np.ndarray]:
    for x in column:
        raw = np.frombuffer(x.as_buffer(), np.uint8)
        yield raw[:-1].view(f"<u{raw[-1]}").astype("<u4")


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return every piece of every row's tokens and its place in a sequence.

    ``tokenizer`` is the path of a tokenizers file on every executor. A document's tokens are those of its text, none if
    it is null, and an end-of-document id. start, length and doc_tokens count tokens; ids_crc32 is the
    checksum of the piece's ids as little-endian 32-bit numbers.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    encoded = map_texts(docs.select(docs[doc_id].alias("doc"), docs[text].alias("text")), "text", ["doc"], "ids binary",
                        lambda texts: [list(map(_stored, _word_tokens(tokenizer).encode(texts)))]).checkpoint()
    rarity = corpus_rarity(encoded)
    made = T.StructType.fromDDL(PIECES)
    result = T.StructType([docs.schema[doc_id]] + made.fields)
    types = to_arrow_schema(made).types

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        for names, ids in _shards(batches):
            pieces = pack_shard(ids, rarity=rarity)
            checks = [zlib.crc32(ids[d][s:s + n].tobytes()) for d, s, n, _, _ in pieces]
            doc, start, length, sequence, offset = np.array(pieces).T
            columns = [start, length, checks, [len(ids[d]) for d in doc], sequence + first, offset]
            first += int(sequence.max()) + 1
            yield pa.RecordBatch.from_arrays([names.take(pa.array(doc))] + [pa.array(x, t) for x, t in zip(columns, types, strict=True)],
                                             names=result.names)

    return by_subject(encoded, rarity).mapInArrow(rows, result)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    names, ids, size = [], [], 0
    for batch in batches:
        begin = 0
        for i, found in enumerate(_read(batch.column(1))):
            if size and size + len(found) > SHARD:
                yield pa.concat_arrays(names + [batch.column(0).slice(begin, i - begin)]), ids
                names, ids, size, begin = [], [], 0, i
            ids.append(found)
            size += len(found)
        names.append(batch.column(0).slice(begin))
    if ids:
        yield pa.concat_arrays(names), ids
