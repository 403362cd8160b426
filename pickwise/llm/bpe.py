"""Byte-pair encoding and decoding with a published word-level vocabulary.

A text is normalised and split into words, and each distinct word of a batch
is encoded once. All those words are merged together: their symbols lie one
after another in one flat array, and every round finds the merge rank of
each neighbouring pair by binary search over the sorted pair keys, then
applies in each word the merge of lowest rank. A batch takes as many rounds
as its slowest word, whatever the number of words.

The vocabulary file is read by path and never trained or copied. It holds a
BPE model with a word-end suffix over byte symbols, whose texts are
composed (NFC), lower-cased and split by ``WORD``.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import read_columns

# Contractions, runs of letters, single digits, runs of other characters; white space is dropped.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"

# Distinct words whose tokens a worker remembers; beyond that it starts anew.
REMEMBERED_WORDS = 200_000

# Characters of text whose words are held at once; a longer text is a batch of its own.
BATCH_CHARS = 2_000_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BpeVocabulary:
    """Token ids and merges of a vocabulary file, as arrays that whole batches are looked up in."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.tokens = np.full(max([*ids.values(), *self.special.values()]) + 1, "", dtype=object)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols])
        self.final = np.array([ids[s + WORD_END] for s in symbols])
        self.base = len(self.tokens)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] * self.base + ids[b] for a, b in merges])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges])
        specials = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.special_pattern = regex.compile(f"({specials})") if specials else None
        self.known: dict[str, np.ndarray] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of tokens; the number of merges for a pair that never merges."""
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], len(self.keys))

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The token ids of each word; no word may be empty."""
        raw = [w.encode() for w in words]
        lengths = np.array([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(lengths)
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        none = len(self.keys)
        while len(symbols):
            ranks = np.full(len(symbols), none)
            same = word[1:] == word[:-1]
            ranks[:-1][same] = self.pair_ranks(symbols[:-1][same], symbols[1:][same])
            starts = np.flatnonzero(np.concatenate([[True], ~same]))
            least = np.minimum.reduceat(ranks, starts)
            counts = np.diff(np.append(starts, len(symbols)))
            # Words without a pair left to merge are finished and leave the arrays.
            open_ = np.repeat(least < none, counts)
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            hit = ((ranks == np.repeat(least, counts)) & open_)[open_]
            symbols, word, ranks = symbols[open_], word[open_], ranks[open_]
            # In a run of overlapping hits (a a a) every second one merges, from the left.
            at = np.arange(len(hit))
            first = hit.copy()
            first[1:] &= ~hit[:-1]
            run_start = np.maximum.accumulate(np.where(first, at, 0))
            hit &= (at - run_start) % 2 == 0
            symbols[hit] = self.merged[ranks[hit]]
            kept = np.ones(len(hit), bool)
            kept[1:] = ~hit[:-1]
            symbols, word = symbols[kept], word[kept]
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.split(symbols[order].astype(np.uint32), np.cumsum(np.bincount(word, minlength=len(words)))[:-1])

    def encode_texts(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text, in batches of about ``BATCH_CHARS`` characters; none for a null text."""
        batch, chars = [], 0
        for text in texts:
            batch.append(text or "")
            chars += len(batch[-1])
            if chars >= BATCH_CHARS:
                yield from self.encode_batch(batch)
                batch, chars = [], 0
        yield from self.encode_batch(batch)

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text. Special tokens spelled out in a text become their ids."""
        split = [self._split(t) for t in texts]
        fresh = list({w for words in split for w in words if w not in self.known})
        if len(self.known) + len(fresh) > REMEMBERED_WORDS:
            self.known = {s: np.array([i], np.uint32) for s, i in self.special.items()}
            fresh = list({w for words in split for w in words if w not in self.known})
        if fresh:
            self.known.update(zip(fresh, self.encode_words(fresh)))
        known = self.known.__getitem__
        return [np.concatenate([*map(known, words)]) if words else np.empty(0, np.uint32) for words in split]

    def _split(self, text: str) -> list[str]:
        if self.special_pattern is None or not any(s in text for s in self.special):
            return WORD.findall(normalised(text))
        for s, i in self.special.items():
            self.known.setdefault(s, np.array([i], np.uint32))
        words: list[str] = []
        for n, part in enumerate(self.special_pattern.split(text)):
            words += [part] if n % 2 else WORD.findall(normalised(part))
        return words

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` joined by spaces, as a vocabulary without a decoder of its own is read."""
        return " ".join(self.tokens[ids])


def normalised(text: str) -> str:
    """Composed and lower-cased character by character; white space needs no change, as no word holds any."""
    # str.lower() spells a sigma at the end of a word in its final form; the vocabulary does not.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def text_batches(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of ``frame`` (column text) in order, in parts of about ``BATCH_CHARS`` characters.

    Ids and decoded text take several times the memory of the text, so a worker holds those of one part only.
    """
    chars = np.cumsum([len(t or "") for t in frame["text"]])
    start = 0
    while start < len(frame):
        before = chars[start - 1] if start else 0
        end = int(np.searchsorted(chars, before + BATCH_CHARS)) + 1
        yield frame.iloc[start:end]
        start = end


@lru_cache(maxsize=2)
def vocabulary(path: str) -> BpeVocabulary:
    """The vocabulary at ``path``, read once in each Python worker."""
    return BpeVocabulary(path)


def encode_documents(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, token_ids (array of integers) and decoded, the text that the ids spell.

    ``path`` must be readable on every executor. Each row gives one row,
    repeated rows included; a null or empty text has no tokens and decodes
    to an empty text. Other columns are ignored.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = vocabulary(path)
        for frame in chain.from_iterable(map(text_batches, frames)):
            ids = bpe.encode_batch([t or "" for t in frame["text"]])
            yield pd.DataFrame({"key": frame["key"], "token_ids": ids, "decoded": [bpe.decode(i) for i in ids]})

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return texts.mapInPandas(run, f"key {kind}, token_ids array<int>, decoded string").withColumnRenamed("key", key)


def digest_documents(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_tokens, and SHA-256 digests of the ids (little-endian 32-bit) and of the decoded text.

    The same encoding as ``encode_documents`` for comparing runs and
    libraries, without sending the ids out of the Python workers.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = vocabulary(path)
        for frame in frames:
            facts = [
                (
                    len(ids),
                    hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                    hashlib.sha256(bpe.decode(ids).encode()).hexdigest(),
                )
                for ids in bpe.encode_texts(frame["text"])
            ]
            columns = ["n_tokens", "ids_sha256", "decoded_sha256"]
            yield frame[["key"]].join(pd.DataFrame(facts, columns=columns, index=frame.index))

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return texts.mapInPandas(run, schema).withColumnRenamed("key", key)


def word_vocabulary_path(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every stored document."""
    return digest_documents(read_columns(spark, root, "documents", "doc_id", "text"), word_vocabulary_path())
