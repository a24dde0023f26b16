"""Run a function over whole texts, one Arrow batch at a time.

``judge`` takes a list of texts (``None`` for null) and returns one list or
array of results per name.  Batches are cut into slices of bounded size before
``judge`` sees them, so memory does not depend on how many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2_000_000


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``SLICE_BYTES`` of text."""
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch[text]), 0), dtype=np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    cuts = np.flatnonzero(np.diff(part)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(part)], strict=True):
        if last > first:
            yield batch.slice(first, last - first)


def with_results(
    documents: DataFrame, keep: dict[str, Column], text: str, judge: Callable[[list], dict], results: str
) -> DataFrame:
    """The columns ``keep`` and, for every row, what ``judge`` finds in its text.

    ``results`` declares the added columns, as in ``"lang string, score double"``.
    """
    source = documents.select(*[c.alias(n) for n, c in keep.items()], F.col(f"`{text}`").alias("_text"))
    added = StructType.fromDDL(results)
    schema = StructType([*source.drop("_text").schema.fields, *added.fields])
    arrow = to_arrow_schema(schema)
    names, fields = list(keep), [arrow.field(f.name) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                found = judge(part["_text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part[n] for n in names] + [pa.array(found[f.name], f.type) for f in fields],
                    schema=arrow,
                )

    return source.mapInArrow(run, schema)


def where_kept(documents: DataFrame, text: str, judge: Callable[[list], dict]) -> DataFrame:
    """The rows, unchanged, whose text gets a true ``kept`` from ``judge``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(judge(part[text].to_pylist())["kept"], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
