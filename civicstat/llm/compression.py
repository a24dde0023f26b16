"""Quality rules from how well a text compresses.

The ratio of compressed to plain size (zstandard) is low for repetitive text
and near one for noise such as encoded binary data.  What is normal depends on
the length, so each length has its own band.  The rules look at the whole text
and at chunks of fixed size, which shows a bad part inside a good text.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstat.llm.batches import where_kept, with_results

SYMBOLS = "#*$%&|<>"
#: From so many bytes on, the ratio has to lie between the two limits.
BANDS = [
    (0, 0.0, 9.9), (200, 0.35, 0.95), (500, 0.3, 0.82), (1_000, 0.27, 0.75), (4_000, 0.22, 0.68), (30_000, 0.15, 0.65),
]
CHUNK_BYTES = 4096
#: A text is rejected if more than this share of its chunks lies outside their band.
BAD_CHUNKS = 0.5
FEWEST_WORDS = 50
REPEATED_PERCENT = 50
RESULTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, ratio double, bad_chunks double"
)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of three words that the text holds more than once."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64)
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 2_000_000:  # so that the next product fits 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    runs = pairs[:-1] * len(number) + ids[2:]
    _, which, count = np.unique(runs, return_inverse=True, return_counts=True)
    again = count[which] > 1
    hit = np.zeros(len(words), dtype=bool)
    for k in range(3):
        hit[k : len(again) + k] |= again
    return int(hit.sum())


def within_band(size: int, ratio: float) -> bool:
    _, least, most = next(b for b in reversed(BANDS) if size >= b[0])
    return least <= ratio <= most


def compression(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Ratio of the whole text, and the share of its chunks outside their band."""
    if not data:
        return 0.0, 0.0
    ratio = len(compressor.compress(data)) / len(data)
    if len(data) <= CHUNK_BYTES:
        return ratio, float(not within_band(len(data), ratio))
    chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    bad = [not within_band(len(c), len(compressor.compress(c)) / len(c)) for c in chunks]
    return ratio, sum(bad) / len(bad)


def judge(texts: list) -> dict[str, list]:
    """Counts and decision for each whole text; words are what ASCII white space parts."""
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    rows = []
    for text in texts:
        text = text or ""
        data = text.encode("utf-8", "surrogatepass")
        words = data.split()
        lines = [x for x in data.split(b"\n") if x.strip()]
        repeated = repeated_words(words)
        failed = len(words) < FEWEST_WORDS or 100 * repeated > REPEATED_PERCENT * len(words)
        ratio, bad = compression(data, compressor)
        rows.append((
            len(words), len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, failed,
            not failed and within_band(len(data), ratio) and bad <= BAD_CHUNKS, ratio, bad,
        ))
    names = [x.split()[0] for x in RESULTS.split(",")]
    return dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else {n: [] for n in names}


def judge_documents(documents: DataFrame) -> DataFrame:
    """One row per document: its id, counts, ratio and whether the rules keep it.

    Null and empty texts have no words, so the base rules reject them.
    """
    return with_results(documents, {"doc_id": F.col("doc_id")}, "text", judge, RESULTS)


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents, unchanged, that the rules keep."""
    return where_kept(documents, "text", judge)
