"""Toxicity scores from character n-grams scaled by naive Bayes ratios.

Each hashed n-gram has a log-count ratio: how much likelier a toxic text holds
it than another one.  N-grams whose ratio could be chance are dropped; a
logistic regression then learns, over texts whose features are these ratios
where the n-gram occurs, how much each of them counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstat.llm.batches import slices, with_results
from civicstat.llm.labelled import held_out, training_texts
from civicstat.llm.ngrams import blocks, hashes

N = 5
BITS = 20
#: A log-count ratio is kept if it is so many standard errors from zero.
SIGNIFICANT = 4.5


@dataclass(frozen=True)
class ToxicityModel:
    feature: np.ndarray  # number of each bucket's feature, or -1
    weights: np.ndarray
    bias: float


def occurring(texts: list, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and feature, each pair once, in order."""
    found = [np.zeros(0, dtype=np.int64)]
    for owners, starts, codes in blocks(texts, N):
        which = feature[hashes(codes, N, BITS)]
        at = np.flatnonzero(which >= 0)
        text = owners[np.searchsorted(starts, at, side="right") - 1]
        found.append(np.unique(text.astype(np.int64) << 32 | which[at]))
    pairs = np.unique(np.concatenate(found))
    return pairs >> 32, pairs & 0xFFFFFFFF


def significant_ngrams(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Buckets whose log-count ratio is no chance, and their ratios.

    Each partition counts in how many of its texts a bucket occurs; Spark adds
    the counts up and returns the few buckets that matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.arange(1 << BITS, dtype=np.int32)
        counts = np.zeros((2, 1 << BITS), dtype=np.int32)
        for batch in batches:
            for part in slices(batch, "text"):
                labels = part["label"].to_numpy()
                text, bucket = occurring(part["text"].to_pylist(), every)
                for label in (0, 1):
                    counts[label] += np.bincount(bucket[labels[text] == label], minlength=1 << BITS)
        held = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": held.astype(np.int32), "clean": counts[0, held], "toxic": counts[1, held]})

    texts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    p, q = F.sum("toxic") + 1, F.sum("clean") + 1
    ratio = F.log(p / (texts.get(1, 0) + 2)) - F.log(q / (texts.get(0, 0) + 2))
    rows = (
        sample.mapInArrow(run, "bucket int, clean int, toxic int").groupBy("bucket")
        .agg(ratio.alias("ratio"), F.sqrt(1 / p + 1 / q).alias("error"))
        .where(F.abs("ratio") > SIGNIFICANT * F.col("error")).orderBy("bucket").collect()
    )
    return np.array([r.bucket for r in rows], dtype=np.int64), np.array([r.ratio for r in rows], dtype=np.float64)


def _curvature(text: np.ndarray, column: np.ndarray, value: np.ndarray, texts: int, columns: int) -> float:
    """Upper end of the loss's second derivative, by power iteration."""
    v, norm = np.ones(columns + 1), 1.0
    for _ in range(30):
        v /= np.linalg.norm(v)
        seen = np.bincount(text, weights=value * v[column], minlength=texts) + v[-1]
        v = np.append(np.bincount(column, weights=value * seen[text], minlength=columns), seen.sum())
        norm = np.linalg.norm(v)
    return 0.3 * norm  # a quarter, and something for what the iteration falls short


def logistic(text: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray, columns: int,
             penalty: float = 1.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge-penalised logistic regression on sparse rows (accelerated gradient)."""
    weights, bias = np.zeros(columns), np.log((label.sum() + 1) / (len(label) - label.sum() + 1))
    ahead, ahead_bias = weights.copy(), bias
    rate = 1 / (_curvature(text, column, value, len(label), columns) + penalty)
    for step in range(steps):
        score = np.bincount(text, weights=value * ahead[column], minlength=len(label)) + ahead_bias
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label
        slope = np.bincount(column, weights=value * error[text], minlength=columns) + penalty * ahead
        new, new_bias = ahead - rate * slope, ahead_bias - rate * error.sum()
        push = step / (step + 3)
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, float(bias)


def fit(documents: DataFrame, labels: DataFrame, most: int = 20_000) -> ToxicityModel:
    """Learn from ``labels.toxic`` on at most about ``most`` documents that are not held out."""
    sample = training_texts(documents, labels, "toxic", most)
    chosen, ratio = significant_ngrams(sample)
    feature = np.full(1 << BITS, -1, dtype=np.int32)
    feature[chosen] = np.arange(len(chosen))


    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, column = occurring(part["text"].to_pylist(), feature)
                each = np.split(column.astype(np.int32), np.searchsorted(text, np.arange(1, part.num_rows)))
                yield pa.RecordBatch.from_pydict(
                    {"label": part["label"], "found": pa.array([x.tobytes() for x in each], pa.binary())}
                )

    # A few numbers for each of at most `most` texts.
    rows = sample.mapInArrow(run, "label int, found binary").collect()
    found = [np.frombuffer(r.found, dtype=np.int32) for r in rows]
    label = np.array([r.label for r in rows], dtype=np.float64)
    column = np.concatenate([np.zeros(0, dtype=np.int32), *found])
    text = np.repeat(np.arange(len(rows)), [len(x) for x in found])
    weights, bias = logistic(text, column, ratio[column], label, len(chosen))
    return ToxicityModel(feature, weights * ratio, bias)


def score(texts: list, model: ToxicityModel) -> np.ndarray:
    text, column = occurring(texts, model.feature)
    total = np.bincount(text, weights=model.weights[column], minlength=len(texts)) + model.bias
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score_documents(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """One row per document: id, whether it was held out, score from 0 to 1, and the decision.

    Null, empty and letterless texts get the score of a text without features.
    """

    def judge(texts: list) -> dict:
        found = score(texts, model)
        return {"score": found, "predicted": (found >= threshold).astype(np.int32)}

    keep = {"doc_id": F.col("doc_id"), "held_out": held_out(F.col("doc_id"))}
    return with_results(documents, keep, "text", judge, "score double, predicted int")
