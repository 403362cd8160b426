"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and from every window of
``WINDOW`` neighbouring hashes the smallest is kept, the rightmost one on
ties. Neighbouring windows mostly keep the same hash, so a fingerprint is
short, and since the choice depends on the characters alone, any passage of
``GRAM + WINDOW - 1`` characters that two texts share leaves the same hash
in both. Positions are kept, so a shared hash says where to look.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 16
WINDOW = 32


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of every run of ``gram`` (a power of two) characters, by doubling the run length."""
    h = codes.astype(np.uint64) + np.uint64(1)
    length, factor = 1, 0x9E3779B97F4A7C15
    while length < gram:
        h = h[:-length] * np.uint64(factor) + (h[length:] ^ (h[length:] >> np.uint64(29)))
        factor = (factor * 0xBF58476D1CE4E5B9 + 2 * length + 1) % 2**64 | 1
        length *= 2
    h ^= h >> np.uint64(32)
    return h * np.uint64(0xD6E8FEB86659FD93)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and their character positions, in order of position.

    A text shorter than ``gram`` is one run that ends in padding; a text with fewer
    hashes than a window is one window. An empty text keeps nothing.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    if len(codes) < gram:
        codes = np.concatenate([codes, np.full(gram - len(codes), 0x110000, "<u4")])
    hashes = gram_hashes(codes, gram) >> np.uint64(32)
    n = len(hashes)
    # Hash first, then the distance from the end: the minimum is the rightmost of equal hashes.
    least = (hashes << np.uint64(32)) | np.arange(n - 1, -1, -1, dtype=np.uint64)
    span, width = 1, min(window, n)
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    kept = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return (kept >> np.uint64(32)).astype(np.uint32), n - 1 - (kept & np.uint64(0xFFFFFFFF)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of two fingerprints' distinct hashes that both hold (Dice); 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) + len(b):
        return 1.0
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b))


def compare_texts(
    texts: DataFrame, text: str, others: list[str], key: str = "doc_id", gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Fingerprints of the ``text`` column and of ``others``, and how alike they are.

    Columns: ``key``; for each text column c, c_hashes and c_positions (arrays
    of the kept hashes and their character positions); for each of
    ``others``, c_likeness to ``text``. Every row gives one row; a null text
    counts as empty, other columns are ignored.
    """
    columns = [text, *others]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = {key: frame[key]}
            kept = {c: [winnow(t or "", gram, window) for t in frame[c]] for c in columns}
            for c in columns:
                out[f"{c}_hashes"] = [h.astype(np.int64) for h, _ in kept[c]]
                out[f"{c}_positions"] = [p for _, p in kept[c]]
            for c in others:
                out[f"{c}_likeness"] = [likeness(a, b) for (a, _), (b, _) in zip(kept[text], kept[c])]
            yield pd.DataFrame(out)

    schema = [f"`{key}` {texts.schema[key].dataType.simpleString()}"]
    schema += [f"`{c}_hashes` array<long>, `{c}_positions` array<int>" for c in columns]
    schema += [f"`{c}_likeness` double" for c in others]
    return texts.select(key, *columns).mapInPandas(run, ", ".join(schema))


def spelled(hashes: str):
    """A fingerprint's hashes as one string of 8 hexadecimal digits each."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")
