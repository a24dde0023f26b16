"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier per bit, linear
in hashed character n-grams, says on which side a text lies; the text gets the
language whose codeword fits the classifiers' margins at the least loss.  A
classifier counts for a language by how often it was right on texts of that
language which it had not learned from.  Texts between two codewords are
flagged as ambiguous.

Training needs the n-gram counts of each language only.  Tasks count over a
bounded sample of labelled texts, and Spark adds their counts up by language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstat.llm.batches import slices, where_kept, with_results
from civicstat.llm.labelled import bounded, held_out
from civicstat.llm.ngrams import blocks, hashes

NGRAMS = (2, 3)
BITS = 15
UNKNOWN = "und"
#: Two languages whose share of the decoded score differs by less are ambiguous.
AMBIGUOUS = 0.1
RESULTS = "lang_pred string, score double, ambiguous boolean, second_lang string"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # orders * buckets x bits, stored bit by bit
    trust: np.ndarray  # languages x bits


def codewords(languages: int) -> np.ndarray:
    """Codewords of -1 and 1: all splits for up to 5 languages, else the best of 50 random codes."""
    if languages <= 5:
        splits = [[1 if s >> k & 1 else -1 for k in range(languages)] for s in range(1, 2 ** (languages - 1))]
        return np.array(splits, dtype=np.float32).T.reshape(languages, -1)
    rng = np.random.default_rng(7)
    length = int(np.ceil(10 * np.log2(languages)))
    best, distance = None, -1
    for _ in range(50):
        code = rng.choice(np.array([-1, 1], dtype=np.float32), (languages, length))
        code[0], code[1] = 1, -1  # every bit separates something
        apart = (length - code @ code.T) / 2
        least = apart[~np.eye(languages, dtype=bool)].min()
        if least > distance:
            best, distance = code, least
    return best


def margins(texts: list, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean weight of each text's n-grams per bit, and the number of letters."""
    total = np.zeros((len(texts), weights.shape[1]), dtype=np.float64)
    grams, size = np.zeros(len(texts)), np.zeros(len(texts))
    for owners, starts, codes in blocks(texts, max(NGRAMS)):
        letter = codes != 32
        np.add.at(size, owners, np.add.reduceat(letter, starts, dtype=np.int64))
        seen = letter.copy()  # an n-gram counts if it holds a letter
        for k in range(1, min(NGRAMS)):
            seen[:-k] |= letter[k:]
        np.add.at(grams, owners, np.add.reduceat(seen, starts, dtype=np.int64) * len(NGRAMS))
        for order, n in enumerate(NGRAMS):
            at = hashes(codes, n, BITS)
            for bit in range(weights.shape[1]):
                found = weights[order << BITS : (order + 1) << BITS, bit][at] * seen
                np.add.at(total[:, bit], owners, np.add.reduceat(found, starts))
    return total / np.maximum(grams, 1)[:, None], size


def _per_language(sample: DataFrame, seen: Callable[[list, list], dict]) -> dict[str, np.ndarray]:
    """Sum what ``seen`` returns by language over a bounded sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                for lang, add in seen(part["text"].to_pylist(), part["lang"].to_pylist()).items():
                    sums[lang] = sums[lang] + add if lang in sums else add
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(sums, pa.string()), "sums": pa.array([x.tobytes() for x in sums.values()], pa.binary())}
        )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            lang = batch["lang"][:1]
            for sums in batch["sums"]:
                total = total + np.frombuffer(sums.as_py(), dtype=np.float32)
        yield pa.RecordBatch.from_pydict({"lang": lang, "sums": [total.tobytes()]})

    schema = "lang string, sums binary"
    rows = sample.mapInArrow(run, schema).groupBy("lang").applyInArrow(add_up, schema).collect()
    return {row.lang: np.frombuffer(row.sums, dtype=np.float32) for row in rows}


def _counts(texts: list, langs: list) -> dict[str, np.ndarray]:
    found: dict[str, np.ndarray] = {}
    for lang in sorted(set(langs)):
        counts = np.zeros(len(NGRAMS) << BITS, dtype=np.float32)
        for _, _, codes in blocks([t for t, x in zip(texts, langs, strict=True) if x == lang], max(NGRAMS)):
            for order, n in enumerate(NGRAMS):
                at = hashes(codes, n, BITS)[codes != 32]
                counts[order << BITS : (order + 1) << BITS] += np.bincount(at, minlength=1 << BITS)
        found[lang] = counts
    return found


def fit(documents: DataFrame, most: int = 3_000, tasks: int = 8) -> LanguageModel:
    """Learn from the text and ``lang`` of documents that are not held out.

    At most about ``most`` documents of each language are used, spread over ``tasks``
    partitions; a quarter of them only serves to measure how far each bit can be trusted.
    Without any labelled text the model knows no language and answers ``und``.
    """
    known = documents.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")) & F.col("text").isNotNull())
    sample = bounded(known.select("doc_id", "text", "lang"), "doc_id", most, by="lang").repartition(tasks, "doc_id")
    checking = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    counts = _per_language(sample.where(~checking), _counts) or _per_language(sample, _counts)
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((len(NGRAMS) << BITS, 1), np.float32), np.zeros((0, 0)))
    code = codewords(len(languages)) if len(languages) > 1 else np.ones((1, 1), dtype=np.float32)
    # Each language counts the same, however many texts it has.
    shares = np.stack([counts[x] / max(1.0, counts[x].sum()) for x in languages])
    smooth = 0.05 / (1 << BITS)
    ahead, behind = (code > 0).astype(np.float32), (code < 0).astype(np.float32)
    mean = lambda side: (shares.T @ side) / np.maximum(side.sum(axis=0), 1)
    weights = np.asfortranarray(np.log(mean(ahead) + smooth) - np.log(mean(behind) + smooth), dtype=np.float32)

    def right(texts: list, langs: list) -> dict[str, np.ndarray]:
        found: dict[str, np.ndarray] = {}
        values, size = margins(texts, weights)
        for value, n, lang in zip(values, size, langs, strict=True):
            if n and lang in languages:
                hit = np.sign(value) == code[languages.index(lang)]
                found[lang] = found.get(lang, 0) + np.append(hit, 1).astype(np.float32)
        return found

    checked = _per_language(sample.where(checking), right)
    trust = np.ones_like(code)
    for k, lang in enumerate(languages):
        if lang in checked:
            trust[k] = (checked[lang][:-1] + 1) / (checked[lang][-1] + 1)
    return LanguageModel(languages, code, weights, trust / trust.sum(axis=1, keepdims=True))


def identify(texts: list, model: LanguageModel) -> dict[str, list]:
    """Language, score, ambiguity and runner-up of each text."""
    if not model.languages:
        return {"lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts),
                "ambiguous": [False] * len(texts), "second_lang": [None] * len(texts)}
    values, size = margins(texts, model.weights)
    # Logistic loss of every codeword, each bit weighted by its trust.
    fit_ = 4 * values[:, None, :] * model.codewords[None]
    loss = (np.logaddexp(0, -fit_) * model.trust[None]).sum(axis=2)
    odds = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
    share = odds / odds.sum(axis=1, keepdims=True)
    order = np.argsort(loss, axis=1, kind="stable")
    best = order[:, 0]
    second = order[:, 1] if len(model.languages) > 1 else best
    rows = np.arange(len(texts))
    empty = size == 0
    names = np.array(model.languages, dtype=object)
    return {
        "lang_pred": np.where(empty, UNKNOWN, names[best]).tolist(),
        "score": np.where(empty, 0.0, np.clip(share[rows, best], 0, 1)).tolist(),
        "ambiguous": (~empty & (second != best) & (share[rows, best] - share[rows, second] < AMBIGUOUS)).tolist(),
        "second_lang": [None if e or s == b else names[s] for e, s, b in zip(empty, second, best, strict=True)],
    }


def identify_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: its id and what ``identify`` says of its whole text.

    Null texts and texts without a letter get ``und`` with score 0.  Equal
    losses go to the language that sorts first.
    """
    keep = {"doc_id": F.col("doc_id"), "held_out": held_out(F.col("doc_id"))}
    return with_results(documents, keep, "text", lambda texts: identify(texts, model), RESULTS)


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, unchanged, that have letters of a language the model knows."""

    def judge(texts: list) -> dict:
        return {"kept": [lang != UNKNOWN for lang in identify(texts, model)["lang_pred"]]}

    return where_kept(documents, "text", judge)
