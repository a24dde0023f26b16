"""Running totals along an ordered sequence, without one task per sequence.

A window ``partitionBy(file).orderBy(line_no)`` would send a whole export
file to a single task; one file may hold a large share of all lines.  The
sequence is therefore cut into fixed-size chunks of consecutive positions:

1. each chunk's total is aggregated (one row per chunk),
2. a window over those small chunk rows gives each chunk the total of all
   chunks before it (its carry),
3. a window partitioned by ``(sequence, chunk)`` gives each row the running
   total inside its chunk, and the carry is joined back on the same keys.

No window partition holds more than one chunk of rows, and the only data
windowed per whole sequence is one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 8192


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    how: str = "sum",
    inclusive: bool = False,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` along ``order``.

    ``order`` must be a non-negative integer position that is unique within
    ``keys``.  With ``inclusive`` the current row is counted, otherwise only
    the rows before it.  A running sum with nothing before it is 0; a running
    max with nothing before it is NULL.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    keys = list(keys)
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)).cast("long"))

    upto = 0 if inclusive else -1
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    local = chunked.withColumn("_local", agg(value).over(in_chunk))

    # Chunk totals come from the rows already partitioned by (keys, chunk),
    # so they need no second scan and no shuffle of the rows.
    totals = local.groupBy(*keys, "_chunk").agg(agg(value).alias("_chunk_total"))
    before_chunk = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(*keys, "_chunk", agg("_chunk_total").over(before_chunk).alias("_carry"))

    joined = local.join(carries, [*keys, "_chunk"], "left")
    if how == "sum":
        total = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        total = F.greatest(F.col("_carry"), F.col("_local"))
    return joined.withColumn(out, total).drop("_chunk", "_carry", "_local")
