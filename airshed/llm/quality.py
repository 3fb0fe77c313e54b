"""A byte-level convolutional network that rates whole texts for quality.

Bytes are embedded, learned filters slide over overlapping chunks of the whole
document, every filter keeps its strongest response, and these maxima are
combined into one probability. Training and scoring are plain numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import picked

#: Bytes of a chunk, and from one chunk's start to the next.
CHUNK, STEP = 12, 4
#: Bytes of text that are scored at a time.
STEP_BYTES = 1 << 17
EMBED, FILTERS, HIDDEN = 6, 48, 16
#: Training texts of each label, at most; passes over them; texts per update.
TRAIN_PER_LABEL = 1500
EPOCHS, UPDATE = 12, 64
#: Few texts are passed over more often.
LEAST_UPDATES = 200
#: Of texts longer than this many bytes, about as many are trained on, in parts from all over
#: the text. This bounds the driver's memory.
TRAIN_BYTES = 1 << 14
PARTS = 8
#: Share of good texts that an update sees as a short excerpt, so that brevity alone isn't a fault.
EXCERPTS = 0.4


@dataclass
class QualityModel:
    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> QualityModel:
        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        return cls(draw(256, EMBED) * 16, draw(CHUNK * EMBED, FILTERS), np.zeros(FILTERS, np.float32),
                   draw(FILTERS, HIDDEN), np.zeros(HIDDEN, np.float32), draw(HIDDEN, 1),
                   np.zeros(1, np.float32))

    def pooled(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every filter's maximum per text, all chunks' responses, all bytes, and the texts' chunks."""
        # Each text is padded to whole steps, and by enough zero bytes to end its last chunk.
        padded = [t + bytes(CHUNK - STEP + -len(t) % STEP + (STEP if not t else 0)) for t in texts]
        data = np.frombuffer(b"".join(padded) + bytes(CHUNK), np.uint8)
        ends = np.cumsum([len(t) for t in padded]) // STEP
        # The last chunk of a text ends with it, so that none reaches into the next text.
        chunks = np.stack([np.append(0, ends[:-1]), ends - CHUNK // STEP + 1], axis=1)
        steps = self.embed[data[:len(data) // STEP * STEP]].reshape(-1, STEP * EMBED)
        n, width = len(steps) - CHUNK // STEP + 1, STEP * EMBED
        # A chunk's response is the sum of its steps' responses to the parts of the filter.
        response = sum((steps @ self.filters[k * width:(k + 1) * width])[k:k + n]
                       for k in range(CHUNK // STEP))
        best = np.maximum.reduceat(response, chunks.ravel(), axis=0)[::2]
        return best, response, data, chunks

    def head(self, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features = np.maximum(best + self.bias, 0)
        hidden = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        z = (hidden @ self.out + self.out_bias)[:, 0]
        return features, hidden, 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        return self.head(self.pooled(texts)[0])[2]

    def gradients(self, texts: list[bytes], y: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy; only the chunks that won a maximum take part."""
        best, response, data, chunks = self.pooled(texts)
        won = np.array([response[a:b].argmax(axis=0) + a for a, b in chunks])
        features, hidden, p = self.head(best)
        dz = ((p - y) / len(y)).astype(np.float32)[:, None]
        dh = (dz @ self.out.T) * (hidden > 0)
        df = (dh @ self.hidden.T) * (features > 0)
        places = won[:, :, None] * STEP + np.arange(CHUNK)
        chunk = data[places]
        d_filters = np.einsum("bf,bfk->kf", df, self.embed[chunk].reshape(*won.shape, -1))
        d_bytes = df[:, :, None] * self.filters.T[None]
        d_embed = np.zeros_like(self.embed)
        np.add.at(d_embed, chunk.ravel(), d_bytes.reshape(-1, EMBED))
        return [d_embed, d_filters, df.sum(0), features.T @ dh, dh.sum(0), hidden.T @ dz, dz.sum(0)]

    def weights(self) -> list[np.ndarray]:
        return [self.embed, self.filters, self.bias, self.hidden, self.hidden_bias, self.out, self.out_bias]


def fit(texts: list[bytes], labels: list[int], seed: int = 0, epochs: int = EPOCHS) -> QualityModel:
    """Train with Adam; both labels weigh the same in every update."""
    rng = np.random.default_rng(seed)
    model, y = QualityModel.fresh(rng), np.array(labels)
    groups = [g for g in (np.flatnonzero(y == k) for k in (0, 1)) if len(g)]
    if len(groups) < 2:
        model.out[:], model.out_bias[:] = 0, 3.0 if y.all() else -3.0
        return model
    first = [np.zeros_like(w) for w in model.weights()]
    second = [np.zeros_like(w) for w in model.weights()]

    def seen(i: int) -> bytes:
        text = texts[i]
        if y[i] and rng.random() < EXCERPTS:
            start = max(0, text.find(b" ", int(rng.integers(0, len(text) + 1))) + 1)
            text = text[start:start + int(rng.integers(8, 160))]
        return text

    steps = max(LEAST_UPDATES, epochs * len(y) // UPDATE)
    for t in range(1, steps + 1):
        rows = np.concatenate([rng.choice(g, UPDATE // 2) for g in groups])
        rate = 4e-3 * min(1.0, 2.0 * (1 - t / (steps + 1)))
        for w, g, m, v in zip(model.weights(), model.gradients([seen(i) for i in rows], y[rows]),
                              first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-7)
    return model


def _bounded(text: Column) -> Column:
    """A text of up to TRAIN_BYTES whole, of a longer one a part from anywhere in each of its PARTS sections."""
    section = F.floor(F.length(text) / PARTS).cast("int")
    part = F.floor(section * (TRAIN_BYTES / F.octet_length(text))).cast("int")
    parts = [F.substring(text, section * k + 1 + F.pmod(F.xxhash64(text, F.lit(k)), section - part + 1).cast("int"), part)
             for k in range(PARTS)]
    return F.when(F.octet_length(text) <= TRAIN_BYTES, text).otherwise(F.concat_ws(" ", *parts))


def train(docs: DataFrame, labels: DataFrame, per_label: int = TRAIN_PER_LABEL) -> QualityModel:
    """Learn from ``doc_id, text`` and ``doc_id, quality``; labels other than 0 and 1 teach nothing.

    About ``per_label`` rows of each label are read, so their ids and texts are few
    at any size of the corpus. Without any label, all texts count as good.
    """
    chosen = picked(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "quality", per_label)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = sorted((r.text, int(r.quality)) for r in
                    texts.select(_bounded(F.col("text")).alias("text"), "quality").collect())
    return fit([t.encode() for t, _ in sample], [q for _, q in sample])


def rater(model: QualityModel):
    """A vectorised function of a text column: the probability of quality 1."""
    @F.pandas_udf("double")
    def rate_texts(texts: pd.Series) -> pd.Series:
        out, held, size = [np.zeros(0)], [], 0
        for text in texts.fillna(""):
            held.append(text.encode())
            size += len(held[-1])
            if size > STEP_BYTES:
                out.append(model.score(held))
                held, size = [], 0
        if held:
            out.append(model.score(held))
        # Matrix products of other sizes differ in the last digits.
        return pd.Series(np.round(np.concatenate(out).astype(float), 5))

    return rate_texts


def rate(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every whole text; null and empty texts count as zero bytes."""
    return docs.select("doc_id", rater(model)("text").alias("score"))
