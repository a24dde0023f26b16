"""Sample documents so that sources, languages and topics get their target weights.

Iterative proportional fitting rakes the tokens of each combination of source,
language and topic until the totals of all three agree with their targets.  The
ratio of raked to present tokens, times the share of the corpus that is wanted,
is how often a document of that combination is taken: below one a probability,
above it a number of copies and a probability for one more.

Every value has a target of its own, however few tokens it holds.  Few
combinations are raked in memory, many as tables.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from civicstat.scratch import stored

#: Up to so many possible combinations of values are raked in memory.
IN_MEMORY = 100_000
#: Present shares to this power are the targets of columns without given ones; it favours small values.
POWER = 0.8


def rake(tokens: np.ndarray, targets: list[np.ndarray], close: float = 1e-6) -> np.ndarray:
    """Scale the cells of ``tokens`` until its totals along each axis match the targets.

    Cells without tokens stay empty.  If that leaves no exact solution, the sweeps
    end when they no longer bring the totals closer.
    """
    cells, best, since = tokens / tokens.sum(), np.inf, 0
    while since < 20:
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(cells.ndim) if i != axis)
            total = cells.sum(axis=others)
            factor = np.divide(target, total, out=np.zeros_like(total), where=total > 0)
            cells = cells * np.expand_dims(factor, others)
        wrong = max(
            np.abs(cells.sum(axis=tuple(i for i in range(cells.ndim) if i != axis)) - target).max()
            for axis, target in enumerate(targets)
        )
        if wrong < close:
            break
        since = since + 1 if wrong > 0.99 * best else 0
        best = min(best, wrong)
    return cells


def rake_tables(cells: DataFrame, wanted: dict[str, DataFrame], close: float = 1e-6) -> DataFrame:
    """What ``rake`` does, for any number of combinations: ``cells`` with a column ``factor``.

    ``cells`` has their values and their ``share`` of all tokens; ``wanted`` has
    the ``target`` of each value by column.  Only a factor for each value is
    stored between the steps.
    """
    factors = {name: target.select(name, F.lit(1.0).alias(f"{name} factor")) for name, target in wanted.items()}

    def scaled(names: list[str]) -> tuple[DataFrame, Column]:
        joined, factor = cells, F.lit(1.0)
        for name in names:
            joined, factor = joined.join(factors[name], name), factor * F.col(f"{name} factor")
        return joined, factor

    best, since = np.inf, 0
    while since < 20:
        wrong = 0.0
        for name, target in wanted.items():
            joined, factor = scaled([n for n in wanted if n != name])
            total, seen = F.col("total"), Observation()
            step = (
                joined.groupBy(name).agg(F.sum(F.col("share") * factor).alias("total"))
                .join(target, name).join(factors[name], name)
                .observe(seen, F.max(F.abs(total * F.col(f"{name} factor") - F.col("target"))).alias("wrong"))
                .select(name, F.when(total > 0, F.col("target") / total).otherwise(0.0).alias(f"{name} factor"))
            )
            factors[name] = stored(step, "mixing-factors")
            wrong = max(wrong, seen.get["wrong"])
        if wrong < close:
            break
        since = since + 1 if wrong > 0.99 * best else 0
        best = min(best, wrong)
    joined, factor = scaled(list(wanted))
    return joined.select(*cells.columns, factor.alias("factor"))


def _rake_in_memory(cells: DataFrame, wanted: dict[str, DataFrame]) -> DataFrame:
    """``rake_tables`` for few combinations."""
    targets = [target.collect() for target in wanted.values()]
    numbers = [{row[0]: i for i, row in enumerate(rows)} for rows in targets]
    rows = cells.select(*wanted, "share").collect()
    at = tuple(np.array([known[row[i]] for row in rows]) for i, known in enumerate(numbers))
    present = np.zeros([len(known) for known in numbers])
    present[at] = [row["share"] for row in rows]
    raked = rake(present, [np.array([row["target"] for row in rows]) for rows in targets])
    factors = np.divide(raked, present, out=np.zeros_like(present), where=present > 0)[at]
    schema = cells.select(*wanted, "share", F.lit(0.0).alias("factor")).schema
    return cells.sparkSession.createDataFrame([(*row, float(x)) for row, x in zip(rows, factors, strict=True)], schema)


def _target_shares(cells: DataFrame, name: str, given: dict[str, float] | None) -> tuple[DataFrame, int]:
    """The target of each value of a column, and the number of values."""
    if given:
        listed = F.create_map(*[F.lit(x) for pair in given.items() for x in (pair[0], float(pair[1]))])
        target = F.coalesce(F.try_element_at(listed, F.col(name)), F.lit(max(0.0, 1.0 - sum(given.values()))))
    else:
        target = F.pow("share", F.lit(POWER))
    shares = cells.groupBy(name).agg(F.sum("share").alias("share"))
    targets = stored(shares.select(name, F.when(F.col("share") > 0, target).otherwise(0.0).alias("target")), "mixing-targets")
    total, values = targets.agg(F.sum("target"), F.count(F.lit(1))).first()
    return targets.withColumn("target", F.col("target") / total), values


def _key(value: Column, given: dict[str, float] | None) -> Column:
    """The value that a document counts for; all those that given targets leave out are one."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    if not given:
        return text
    others = max(given, key=len) + "+"  # longer than any listed value
    return F.when(text.isin(list(given)), text).otherwise(F.lit(others))


def sampling_rates(documents: DataFrame, keys: dict[str, Column], tokens: Column,
                   targets: dict[str, dict[str, float]], keep: float, copies: float) -> DataFrame:
    """Every combination of ``keys`` that documents have, with its ``rate``, ``keep`` on average and ``copies`` at most."""
    cells = stored(
        documents.select(*[key.alias(name) for name, key in keys.items()], tokens.alias("tokens"))
        .groupBy(*keys).agg(F.sum("tokens").cast("double").alias("tokens")),
        "mixing-cells",
    )
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.select(*keys, F.lit(1.0).alias("rate"))
    cells = cells.select(*keys, (F.col("tokens") / total).alias("share"))
    found = {name: _target_shares(cells, name, targets.get(name)) for name in keys}
    wanted = {name: target for name, (target, _) in found.items()}
    few = math.prod(values for _, values in found.values()) <= IN_MEMORY
    raked = stored((_rake_in_memory if few else rake_tables)(cells, wanted), "mixing-rates")
    rate = F.when(F.col("share") > 0, F.least(F.col("factor") * keep, F.lit(float(copies)))).otherwise(0.0)
    return raked.select(*keys, rate.alias("rate"))


def sample_mixture(documents: DataFrame, columns: dict[str, Column], tokens: Column,
                   targets: dict[str, dict[str, float]] | None = None, keep: float = 0.5, copies: float = 4, seed: int = 0) -> DataFrame:
    """The sampled documents, unchanged but for a column ``sampling_rate``.

    The mixture holds about the share ``keep`` of all tokens.  Documents that are
    wanted more often than they occur are repeated, up to ``copies`` times; where
    that is not enough, the mixture holds less of them than wanted.

    ``targets`` gives the wanted share of each value by column; values it leaves
    out share what remains.  In a column without targets each value is wanted by
    its flattened share.  Whether a document stays depends on its id, text and
    ``seed`` only.  Null values count as empty strings.
    """
    targets = targets or {}
    keys = {f"mixing {name}": _key(column, targets.get(name)) for name, column in columns.items()}
    rates = sampling_rates(documents, keys, tokens, {f"mixing {name}": given for name, given in targets.items()}, keep, copies)
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 31)) / float(1 << 31)
    rate = F.col("mixing rate")
    times = (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")
    found = documents.withColumns(keys).join(rates.withColumnRenamed("rate", "mixing rate"), list(keys)).where(times > 0)
    return (
        found.withColumn("sampling_rate", rate).withColumn("mixing copy", F.explode(F.array_repeat(F.lit(0), times)))
        .drop("mixing copy", "mixing rate", *keys)
    )
