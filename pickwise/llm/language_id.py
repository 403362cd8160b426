"""Language identification by a bidirectional gated recurrent network over bytes.

Two small recurrent networks read the UTF-8 bytes of a text, one forwards and
one backwards. Their states together give every byte position a probability
for each language, and a document's probabilities are the mean over all its
positions. Texts are read in windows of ``STEPS`` bytes, so any number of
documents of any length is one matrix with a window in each column.

The network is trained with numpy by backpropagation through time on a
bounded sample of labelled documents, ``SAMPLE`` for each language, and its
few thousand weights are sent to the tasks that read all texts whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.tables import read_columns

UNDETERMINED = "und"

# Labelled documents that the network learns from, for each language, and the characters taken of each.
SAMPLE = 500
EXCERPT = 400

STEPS = 64
UNITS = 8
PAD = 256

# Windows read at once; the arrays of one step then stay in the processor's cache.
COLUMNS = 4096

# Characters of text that a task labels and returns at a time.
PART_CHARS = 2_000_000


@dataclass
class LanguageModel:
    """Languages and weights: symbols (2, 3 units, 257), states (2, 3 units, units), output, bias.

    The first axis is the reading direction; the 3 x units rows are the
    update gate, the reset gate and the candidate state.
    """

    languages: list[str]
    symbols: np.ndarray
    states: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in columns of ``STEPS`` padded with ``PAD``, and the text that each column belongs to."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    counts = -(-lengths // STEPS)
    text = np.repeat(np.arange(len(texts)), counts)
    flat = np.full(counts.sum() * STEPS, PAD, np.int16)
    shift = np.concatenate([[0], np.cumsum(counts * STEPS - lengths)[:-1]])
    data = np.frombuffer(b"".join(texts), np.uint8)
    flat[np.arange(len(data)) + np.repeat(shift, lengths)] = data
    return flat.reshape(-1, STEPS).T.copy(), text


def position_probabilities(model: LanguageModel, columns: np.ndarray) -> np.ndarray:
    """The probability of each language at each position: (steps, languages, columns); 0 at padding."""
    units, (steps, width) = model.states.shape[2], columns.shape
    # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so one function serves gates and candidate.
    half = np.ones((3 * units, 1), np.float32)
    half[: 2 * units] = 0.5
    symbols, states = model.symbols * half, model.states * half
    scores = np.empty((steps, len(model.languages), width), np.float32)
    scores[:] = model.bias[:, None]
    h = np.zeros((2, units, width), np.float32)
    inputs, summed = np.empty((2, 2, 3 * units, width), np.float32)
    for t in range(steps):
        for side, at in ((0, t), (1, steps - 1 - t)):
            np.take(symbols[side], columns[at], axis=1, out=inputs[side], mode="clip")
        np.matmul(states, h, out=summed)
        gates = summed[:, : 2 * units]
        gates += inputs[:, : 2 * units]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        new = summed[:, 2 * units :]
        new *= gates[:, units:]
        new += inputs[:, 2 * units :]
        np.tanh(new, out=new)
        h -= new
        h *= gates[:, :units]
        h += new
        scores[t] += model.output[0] @ h[0]
        scores[steps - 1 - t] += model.output[1] @ h[1]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    scores *= (columns != PAD)[:, None]
    return scores


def gradients(model: LanguageModel, columns: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss over all positions, by backpropagation through time."""
    units, (steps, width) = model.states.shape[2], columns.shape
    order = [columns, columns[::-1]]
    kept, h = [], np.zeros((2, units, width), np.float32)
    for t in range(steps):
        x = np.stack([model.symbols[side][:, order[side][t]] for side in (0, 1)])
        u = model.states @ h
        gates = 1 / (1 + np.exp(-(x[:, : 2 * units] + u[:, : 2 * units])))
        z, r = gates[:, :units], gates[:, units:]
        new = np.tanh(x[:, 2 * units :] + r * u[:, 2 * units :])
        kept.append((h, z, r, new, u[:, 2 * units :]))
        h = new + z * (h - new)
    after = np.stack([k[0] for k in kept[1:]] + [h])  # (steps, 2, units, width)
    both = np.concatenate([after[:, 0], after[::-1, 1]], axis=1)
    weights = np.concatenate([model.output[0], model.output[1]], axis=1)
    scores = weights @ both + model.bias[:, None]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    d = scores / scores.sum(axis=1, keepdims=True)
    d[:, labels, np.arange(width)] -= 1
    real = columns != PAD
    d *= real[:, None] / real.sum()
    d_output = np.einsum("tlb,tub->lu", d, both, optimize=True)
    d_both = weights.T @ d
    d_after = np.stack([d_both[:, :units], d_both[::-1, units:]], axis=1)
    d_states, d_h = np.zeros_like(model.states), np.zeros_like(h)
    d_inputs = np.empty((steps, 2, 3 * units, width), np.float32)
    for t in reversed(range(steps)):
        before, z, r, new, u = kept[t]
        d_h = d_h + d_after[t]
        d_new = d_h * (1 - z) * (1 - new**2)
        d_z = d_h * (before - new) * z * (1 - z)
        d_r = d_new * u * r * (1 - r)
        d_inputs[t] = np.concatenate([d_z, d_r, d_new], axis=1)
        d_u = np.concatenate([d_z, d_r, d_new * r], axis=1)
        d_states += d_u @ before.transpose(0, 2, 1)
        d_h = d_h * z + model.states.transpose(0, 2, 1) @ d_u
    d_symbols = np.stack(
        [
            [np.bincount(order[side].ravel(), d_inputs[:, side, row].ravel(), PAD + 1) for row in range(3 * units)]
            for side in (0, 1)
        ]
    )
    return [d_symbols, d_states, np.stack([d_output[:, :units], d_output[:, units:]]), d.sum(axis=(0, 2))]


def train(texts: list[str], labels: list[str], rounds: int = 250, width: int = 256, seed: int = 1) -> LanguageModel:
    """A model fitted to labelled texts by Adam; every language is drawn equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    columns, text = windows([t.encode(errors="replace") for t in texts])
    label = np.array([languages.index(x) for x in labels])[text]
    members = [np.flatnonzero(label == i) for i in range(len(languages))]
    shapes = [(2, 3 * UNITS, PAD + 1), (2, 3 * UNITS, UNITS), (2, len(languages), UNITS), (len(languages),)]
    weights = [rng.normal(0, s, shape).astype(np.float32) for s, shape in zip((0.3, 0.3, 0.3, 0), shapes)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for n in range(1, rounds + 1):
        weights[0][:, :, PAD] = 0
        weights[0][:, :UNITS, PAD] = 30  # padding keeps the state as it is
        drawn = rng.integers(len(languages), size=width)
        batch = np.array([rng.choice(members[i]) for i in drawn])
        rate = 0.02 * min(1, 2 * (1 - n / (rounds + 1)))
        for w, m, v, g in zip(weights, first, second, gradients(LanguageModel(languages, *weights), columns[:, batch], drawn)):
            m += 0.1 * (g - m)
            v += 0.01 * (g**2 - v)
            w -= rate * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.99**n)) + 1e-8)
    weights[0][:, :, PAD] = 0
    weights[0][:, :UNITS, PAD] = 30
    return LanguageModel(languages, *weights)


def document_probabilities(model: LanguageModel, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each text the mean probability of each language, and the share of positions where it is the likeliest."""
    columns, text = windows(texts)
    sums, votes = np.zeros((2, len(model.languages), len(texts)))
    for start in range(0, columns.shape[1], COLUMNS):
        part = slice(start, start + COLUMNS)
        p = position_probabilities(model, columns[:, part])
        best = (p == p.max(axis=1, keepdims=True)) & (columns[:, None, part] != PAD)
        for i in range(len(model.languages)):
            sums[i] += np.bincount(text[part], p[:, i].sum(axis=0), len(texts))
            votes[i] += np.bincount(text[part], best[:, i].sum(axis=0), len(texts))
    lengths = np.maximum([len(t) for t in texts], 1)
    return (sums / lengths).T, (votes / lengths).T


def labelled_sample(docs: DataFrame, learn: Column, text: str, language: str, key: str) -> tuple[list[str], list[str]]:
    """Excerpts of up to ``SAMPLE`` labelled documents of each language, chosen by a hash of their key."""
    order = F.xxhash64(key)
    start = F.pmod(order, F.greatest(F.char_length(text) - EXCERPT, F.lit(1))).cast("int") + 1
    excerpts = docs.where(learn & F.col(language).isNotNull() & (F.char_length(text) > 0)).select(
        F.col(language).alias("language"), order.alias("order"), F.substring(text, start, F.lit(EXCERPT)).alias("excerpt")
    )
    w = Window.partitionBy("language").orderBy("order", "excerpt")
    drawn = excerpts.withColumn("n", F.row_number().over(w)).where(F.col("n") <= SAMPLE)
    rows = sorted((r["language"], r["order"], r["excerpt"]) for r in drawn.collect())
    return [r[2] for r in rows], [r[0] for r in rows]


def labelled_parts(frame: pd.DataFrame, model: LanguageModel | None, text: str, passed: list[str]) -> Iterator[pd.DataFrame]:
    """The columns ``passed`` of ``frame`` with the language of each ``text``, about ``PART_CHARS`` characters at a time.

    That bounds the memory of the windows and of the rows on their way back to Spark.
    """
    chars = np.cumsum([len(t) if t is not None else 0 for t in frame[text]], dtype=np.int64)
    for rows in np.split(np.arange(len(frame)), np.flatnonzero(np.diff(chars // PART_CHARS)) + 1):
        part = frame.iloc[rows]
        found = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "position_share": 0.0}, index=part.index)
        known = np.flatnonzero([model is not None and t is not None and any(map(str.isalpha, t)) for t in part[text]])
        if len(known):
            p, share = document_probabilities(model, [part[text].iat[i].encode(errors="replace") for i in known])
            best = p.argmax(axis=1)
            found.iloc[known, 0] = np.array(model.languages, dtype=object)[best]
            found.iloc[known, 1] = np.clip(p[np.arange(len(known)), best], 0, 1)
            found.iloc[known, 2] = share[np.arange(len(known)), best]
        yield part[passed].join(found)


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", passed: list[str] | None = None) -> DataFrame:
    """The columns ``passed`` of ``docs`` (by default all) with lang_pred, score and position_share.

    ``score`` is the mean probability of the predicted language over all bytes of the
    text, ``position_share`` the share of positions labelled with it. A text that is null
    or has no letter is ``und`` with score 0, as is every text without a model. Every row gives one row.
    """
    passed = docs.columns if passed is None else passed
    body = text if text in passed else "_text"

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield from labelled_parts(frame, model, body, passed)

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in passed)
    read = docs.select(*passed) if text in passed else docs.select(*passed, F.col(text).alias(body))
    return read.mapInPandas(run, f"{kinds}, lang_pred string, score double, position_share double")


def fit(docs: DataFrame, learn: Column, text: str = "text", language: str = "lang", key: str = "doc_id") -> LanguageModel | None:
    """A model learnt from the labelled documents where ``learn`` holds; None if there are none."""
    texts, labels = labelled_sample(docs, learn, text, language, key)
    return train(texts, labels) if texts else None


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every stored document; a third of the documents is held out from learning."""
    docs = read_columns(spark, root, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs, ~held_out)
    return identify(docs.withColumn("held_out", held_out), model, passed=["doc_id", "held_out"])
