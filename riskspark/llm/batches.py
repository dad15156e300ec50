"""Run Python over the texts of a DataFrame, a bounded amount at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema

#: Characters handed to one call; a single longer text is still handed over whole.
CHARS = 1_500_000

#: Bytes, about, that travel to Python at a time, unless the session names another limit: both sides hold whole batches.
BATCH_BYTES = 4 << 20


def limit_batches(df: DataFrame) -> DataFrame:
    """Return ``df`` after setting its session's limit on the bytes of a batch, if that is unset."""
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, BATCH_BYTES)
    return df


def runs(texts: Sequence[str], chars: int = CHARS) -> Iterator[tuple[int, int]]:
    """Split texts into consecutive slices of about ``chars`` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def map_texts(df: DataFrame, text: str, keep: Sequence[str], schema: str,
              derive: Callable[[list], Sequence[Sequence]], chars: int = CHARS) -> DataFrame:
    """Return columns ``keep`` of ``df`` and those that ``derive`` makes of its texts.

    ``derive`` gets a list of texts, None where they are null, and returns one
    sequence for each column of ``schema``. No other column of ``df`` is read,
    so further columns may have any name.
    """
    made = T.StructType.fromDDL(schema)
    result = T.StructType([df.schema[c] for c in keep] + made.fields)
    types = to_arrow_schema(made).types

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep)).to_pylist()
            for start, end in runs([x or "" for x in texts], chars):
                columns = derive(texts[start:end])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(start, end - start) for i in range(len(keep))]
                    + [pa.array(x, kind) for x, kind in zip(columns, types, strict=True)],
                    names=result.names)

    return limit_batches(df).select(*[df[c] for c in keep], df[text].alias("text of the row")).mapInArrow(rows, result)


def keep_texts(df: DataFrame, text: str, decide: Callable[[list], Sequence[bool]], chars: int = CHARS) -> DataFrame:
    """Return the rows of ``df`` whose text ``decide`` keeps, with all their columns.

    Only texts go to Python and only the decisions come back.
    """
    @arrow_udf("boolean")
    def kept(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        return pa.array([k for start, end in runs([x or "" for x in texts], chars) for k in decide(texts[start:end])], pa.bool_())

    return limit_batches(df).where(kept(df[text]))
