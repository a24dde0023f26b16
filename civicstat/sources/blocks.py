"""Whether a line begins inside a quoted field, without sorting all lines.

That depends on every quote before it in its file.  A task reads most lines of a
file in a row, so it can follow the quotes itself, except that it does not know
how its first line begins.  Each run of consecutive lines (a block) is therefore
read as if no quote were open, and summed up in one row: whether its quotes
change the state, and where its last record opens.  Put in order, these few rows
tell which blocks began inside a field; their lines are read the other way round.

Blocks are stored once with what was found, so the export is read once and no
line is moved.  Lines in any order are right too, only in more and shorter blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicstat.scratch import stored

DEFAULT_BLOCK = 1 << 20


def _in_blocks(lines: DataFrame, longest: int) -> DataFrame:
    """``lines`` with the first line number of their block, and their state if no quote is open there.

    ``inside`` tells whether the line begins inside a quoted field, and ``opened``
    is the number of the last line before it in the block with an odd number of
    quotes, or -1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, last, block, inside, opened = None, -1, 0, 0, -1  # how the block before ended
        for batch in batches:
            files, numbers = batch["export_file"].dictionary_encode(), batch["line_no"].to_numpy()
            codes = files.indices.to_numpy()
            order = np.lexsort((numbers, codes))
            if (np.diff(order) != 1).any():
                batch, codes, numbers = batch.take(pa.array(order)), codes[order], numbers[order]
            odd = batch["odd"].to_numpy(zero_copy_only=False).astype(np.int64)
            blocks, states, openers = (np.zeros(len(odd), dtype=np.int64) for _ in range(3))
            starts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(numbers) != 1) | (numbers[1:] % longest == 0)) + 1
            for start, end in zip([0, *starts], [*starts, len(odd)], strict=True):
                if start == end:
                    continue
                name = files.dictionary[int(codes[start])].as_py()
                if name != file or numbers[start] != last + 1 or numbers[start] % longest == 0:
                    file, block, inside, opened = name, numbers[start], 0, -1
                here, number = odd[start:end], numbers[start:end]
                blocks[start:end] = block
                states[start:end] = (np.cumsum(here) - here + inside) % 2
                reached = np.maximum.accumulate(np.append(opened, np.where(here, number, -1)))
                openers[start:end] = reached[:-1]
                last, inside, opened = number[-1], (inside + here.sum()) % 2, reached[-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(blocks), pa.array(states == 1), pa.array(openers)],
                names=[*batch.schema.names, "block", "inside", "opened"],
            )

    found = StructType.fromDDL("block long, inside boolean, opened long")
    return lines.mapInArrow(run, StructType([*lines.schema.fields, *found.fields]))


def follow_quotes(lines: DataFrame, longest: int = DEFAULT_BLOCK) -> DataFrame:
    """``lines`` with ``inside`` and ``opened`` as seen along their whole file.

    ``lines`` has ``export_file``, ``line_no`` and ``odd``, which tells whether the
    line has an odd number of quotes.  Blocks end at multiples of ``longest`` at the latest.
    """
    found, cores = _in_blocks(lines, longest), lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:  # a small export is dealt out, so that all cores can parse it
        found = found.repartition(cores)
    found = stored(found, "export-blocks")
    blocks = found.groupBy("export_file", "block").agg(
        (F.sum(F.col("odd").cast("int")) % 2).alias("odd"), F.max(F.when(F.col("odd"), F.col("line_no"))).alias("opened")
    )
    earlier = Window.partitionBy("export_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = blocks.select(
        "export_file", "block", (F.sum("odd").over(earlier) % 2 == 1).alias("began_inside"), F.max("opened").over(earlier).alias("opened_before")
    ).where("began_inside")  # few, as most blocks begin with a record
    began = F.coalesce("began_inside", F.lit(False))
    opened = F.when((F.col("opened") < 0) & began, F.col("opened_before")).otherwise(F.col("opened"))
    return found.join(within, ["export_file", "block"], "left").select(
        *lines.columns, (F.col("inside") != began).alias("inside"), opened.alias("opened")
    )
