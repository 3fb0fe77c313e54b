"""A convolutional network over hashed words that rates whole texts for toxicity.

Words and their stems are hashed to embeddings, filters of one to three words slide over the text, every
filter keeps its strongest response, and these maxima are combined into one probability.
Every labelled text takes part in training: in each round all tasks train on their own texts, and
their weights are averaged. Each language has a threshold of its own, and scores are moved so that
it lies at one half.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm import language
from airshed.llm.shingles import mix, word_hashes
from airshed.llm.tables import by_size, mapped, stored, summed

BUCKETS, EMBED = 1 << 15, 8
WIDTHS, FILTERS = (1, 2, 3), 8
#: Bytes of text that are scored at a time.
STEP_BYTES = 1 << 20
#: Rounds over all training texts, texts of an update, and updates of a task in each round, at least.
EPOCHS, UPDATE, LEAST_UPDATES = 8, 64, 32
#: One in so many labelled texts sets the thresholds, and the others teach the weights.
ASIDE = 4
#: Steps in which scores are counted to find a threshold, for each unit of log-odds.
LEVELS = 100
#: Bytes that stand for a word's stem, so that its inflected forms are alike.
STEM = 7
#: Training texts that a word must be in to have an embedding; others would be learned by heart.
COMMON = 4
#: Share by which weights shrink in each update at the full learning rate.
DECAY = 3e-3
#: Toxic texts of a language at which its own threshold weighs as much as the common one.
OWN = 10
#: Everything but ASCII letters and the bytes of other letters parts words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
#: The word that stands after each text, so that no filter reaches the next.
PAD = 0


def word_ids(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's words as two embedding numbers, for the word and for its stem; PAD is neither."""
    if not texts:
        return []
    plain = [t.translate(_LETTERS).lower() for t in texts]
    words, counts = word_hashes(plain)
    data = np.frombuffer(b" ".join(plain) + b" " * STEM, np.uint8)
    starts = np.flatnonzero((data != 32) & (np.concatenate([[32], data[:-1]]) == 32))
    stems, inside = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for k in range(STEM):
        inside &= data[starts + k] != 32
        stems = np.where(inside, stems << np.uint64(8) | data[starts + k], stems)
    ids = np.stack([words, mix(stems)], axis=1) % np.uint64(BUCKETS - 1) + np.uint64(1)
    return np.split(ids.astype(np.uint16), np.cumsum(counts)[:-1])


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


@dataclass
class ToxicityModel:
    embed: np.ndarray
    #: One array of (width, EMBED, FILTERS) for each of WIDTHS.
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    #: Which words have an embedding.
    known: np.ndarray
    languages: language.LanguageModel | None = None
    #: Log-odds from which on a text is toxic, for each language and for others.
    thresholds: dict[str, float] = field(default_factory=dict)
    common: float = 0.0

    def pooled(self, texts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
        """Every filter's maximum per text, all responses, all words, and the texts' bounds."""
        pads = np.full((max(WIDTHS), 2), PAD, np.uint16)
        ids = np.concatenate([*(part for t in texts for part in (t, pads)), pads])
        ends = np.cumsum([len(t) + len(pads) for t in texts])
        starts = ends - [len(t) + len(pads) for t in texts]
        # A text's windows start at its words; one without words has the first pad's.
        bounds = np.stack([starts, np.maximum(ends - len(pads), starts + 1)], axis=1)
        n, found = len(ids) - max(WIDTHS) + 1, []
        for f in self.filters:
            # What each word adds at each place of the filter is worked out once for all words.
            found.append(sum((self.embed @ part)[ids[k:k + n, j]] for k, part in enumerate(f) for j in (0, 1)))
        best = np.concatenate([np.maximum.reduceat(r, bounds.ravel(), axis=0)[::2] for r in found], axis=1)
        return best, found, ids, bounds

    def head(self, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(best + self.bias, 0)
        return features, 1 / (1 + np.exp(-np.clip((features @ self.out + self.out_bias)[:, 0], -30, 30)))

    def raw_scores(self, texts: list[np.ndarray]) -> np.ndarray:
        return self.head(self.pooled(texts)[0])[1] if texts else np.zeros(0)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probabilities, moved so that the threshold of each text's likely language is one half."""
        raw = self.raw_scores(word_ids([t.encode() for t in texts]))
        spoken = self.languages.predicted(texts)[0]
        limits = np.array([self.thresholds.get(k, self.common) for k in spoken])
        return 1 / (1 + np.exp(limits - _logit(raw)))

    def gradients(self, texts: list[np.ndarray], y: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Of the weighted cross-entropy; only the windows that won a maximum take part."""
        best, found, ids, bounds = self.pooled(texts)
        features, p = self.head(best)
        dz = ((p - y) * weight).astype(np.float32)[:, None]
        df = (dz @ self.out.T) * (features > 0)
        d_embed, d_filters = np.zeros_like(self.embed), []
        for i, (f, r) in enumerate(zip(self.filters, found)):
            mine = df[:, i * FILTERS:(i + 1) * FILTERS]
            won = np.array([r[a:b].argmax(axis=0) + a for a, b in bounds])
            parts = []
            for k, part in enumerate(f):
                words = ids[won + k]
                parts.append(np.einsum("bf,bfje->ef", mine, self.embed[words]))
                step = np.broadcast_to((mine[:, :, None] * part.T)[:, :, None], (*words.shape, EMBED))
                np.add.at(d_embed, words.ravel(), step.reshape(-1, EMBED))
            d_filters.append(np.stack(parts))
        d_embed[~self.known] = 0
        return [d_embed, *d_filters, df.sum(0), features.T @ dz, dz.sum(0)]

    def weights(self) -> list[np.ndarray]:
        return [self.embed, *self.filters, self.bias, self.out, self.out_bias]


def _word_counts(blocks: Iterable[tuple[list[np.ndarray], np.ndarray]]) -> np.ndarray:
    """Texts and toxic texts that hold each word, and at PAD's place all texts and all toxic ones."""
    out = np.zeros((2, BUCKETS))
    for texts, y in blocks:
        for text, toxic in zip(texts, y):
            words = np.append(np.unique(text), PAD).astype(int)
            out[:1 + toxic, words] += 1
    return out


def _started(counts: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """Random weights, but for one coordinate that holds how much a word speaks for toxicity.

    A telling word is one of hundreds in a text, and no maximum would find it by chance.
    """
    there, toxic = counts
    share = np.clip(toxic[PAD] / max(there[PAD], 1), 0.01, 0.99)
    weight = _logit((toxic + 10 * share) / (there + 10)) - _logit(share)
    embed = (rng.standard_normal((BUCKETS, EMBED)) * 0.05).astype(np.float32)
    embed[:, 0] = weight
    known = (there >= COMMON) & (np.arange(BUCKETS) != PAD)
    embed[~known] = 0
    filters = [(rng.standard_normal((w, EMBED, FILTERS)) * 0.1).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, ::2] += 1 / len(f)
    n = FILTERS * len(WIDTHS)
    return ToxicityModel(embed, filters, np.zeros(n, np.float32),
                         np.full((n, 1), 0.1, np.float32), np.zeros(1, np.float32), known)


def _updates(y: np.ndarray, least: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The rows of each update and their weights: every row takes part, and both labels weigh the same.

    The rarer label has a quarter of each update at least, so its rows may take part several times.
    """
    groups = [g for g in (np.flatnonzero(y == k) for k in (0, 1)) if len(g)]
    sizes = [max(UPDATE // 4, round(UPDATE * len(g) / len(y))) for g in groups]
    n = max(least, *(-(-len(g) // k) for g, k in zip(groups, sizes)))
    return (np.concatenate([np.resize(rng.permutation(g), (n, k)) for g, k in zip(groups, sizes)], axis=1),
            np.concatenate([np.full(k, 0.5 / k) for k in sizes]))


def _improve(model: ToxicityModel, blocks: Iterable[tuple[list[np.ndarray], np.ndarray]], rate: float,
             rng: np.random.Generator) -> int:
    """Train with Adam on every text of the blocks; returns how many there were."""
    first = [np.zeros_like(w) for w in model.weights()]
    second = [np.zeros_like(w) for w in model.weights()]
    t = n = 0
    for texts, y in blocks:
        updates, weight = _updates(y, 1 if t else LEAST_UPDATES, rng)
        n += len(y)
        for rows in updates:
            t += 1
            for i, (w, g, m, v) in enumerate(zip(
                    model.weights(), model.gradients([texts[r] for r in rows], y[rows], weight), first, second)):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                # Embeddings move slowly, as most words are seen in few texts.
                w -= rate * (0.1 if not i else 1) * ((m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-7))
                w -= rate / 1e-2 * DECAY * w
    return n


def _trained(counts: np.ndarray, improved: Callable[[ToxicityModel, float, int], None], seed: int,
             epochs: int) -> ToxicityModel:
    """Start from the word counts, then improve the weights in rounds over all texts."""
    model, (n, toxic) = _started(counts, np.random.default_rng(seed)), counts[:, PAD]
    if not 0 < toxic < n:
        model.out[:], model.out_bias[:] = 0, 3.0 if toxic else -3.0
        return model
    for k in range(epochs):
        improved(model, 1e-2 * min(1.0, 2.0 * (1 - (k + 0.5) / epochs)), seed + k)
    return model


def fit(texts: list[np.ndarray], labels: list[int], seed: int = 0, epochs: int = EPOCHS) -> ToxicityModel:
    """Train on texts that are at hand, as one task does with its own."""
    own = [(texts, np.array(labels, int))]
    return _trained(_word_counts(own), lambda model, rate, k: _improve(model, own, rate, np.random.default_rng(k)),
                    seed, epochs)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterable[tuple[list[np.ndarray], np.ndarray]]:
    """Stored texts as words and labels, some at a time."""
    for batch in by_size(batches, "words"):
        yield ([np.frombuffer(w, np.uint16).reshape(-1, 2) for w in batch.column("words").to_pylist()],
               batch.column("toxic").to_numpy())


def fit_all(taught: DataFrame, seed: int = 0, epochs: int = EPOCHS) -> ToxicityModel:
    """Train on every row of ``words, toxic``, wherever it lies.

    In each round every task trains on its own rows, from the same weights, and the new
    weights are averaged by number of rows. A task holds some rows at a time.
    """
    def improved(model: ToxicityModel, rate: float, k: int) -> None:
        def own(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            n = _improve(model, _blocks(batches), rate, np.random.default_rng(k))
            return np.concatenate([*(w.ravel() for w in model.weights()), [1.0]]) * n

        sizes = [w.size for w in model.weights()]
        *new, n = np.split(summed(taught, own, sum(sizes) + 1), np.cumsum(sizes))
        for w, total in zip(model.weights(), new):
            w[:] = (total / n).reshape(w.shape)

    counts = summed(taught, lambda batches: _word_counts(_blocks(batches)).ravel(), 2 * BUCKETS)
    return _trained(counts.reshape(2, BUCKETS), improved, seed, epochs)


def best_threshold(levels: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the greatest F1, half-way to the next lower level; counts are per level."""
    order = np.argsort(-levels)
    s, hit = levels[order], np.cumsum(toxic[order])
    k = int((2 * hit / (np.cumsum((clean + toxic)[order]) + toxic.sum())).argmax())
    return float((s[k] + s[min(k + 1, len(s) - 1)]) / 2)


def calibrate(model: ToxicityModel, counted: pd.DataFrame) -> None:
    """Set a threshold for each language; one with few toxic texts stays near the common one.

    ``counted`` has the numbers of ``clean`` and ``toxic`` texts per ``spoken`` language and ``level``.
    """
    def best(rows: pd.DataFrame) -> float | None:
        by = rows.groupby("level")[["clean", "toxic"]].sum()
        both = (by.sum() > 0).all()
        return best_threshold(by.index.to_numpy() / LEVELS, by.clean.to_numpy(), by.toxic.to_numpy()) if both else None

    common = best(counted)
    if common is None:
        return
    model.common = common
    for spoken, rows in counted.groupby("spoken"):
        own, toxic = best(rows), rows.toxic.sum()
        if own is not None:
            model.thresholds[spoken] = float((toxic * own + OWN * common) / (toxic + OWN))


def train(docs: DataFrame, labels: DataFrame, languages: language.LanguageModel) -> ToxicityModel:
    """Learn from ``doc_id, text`` and ``doc_id, toxic``; labels other than 0 and 1 teach nothing.

    Every labelled text is read whole. One in ASIDE sets the thresholds and the others
    teach the weights; copies are on the same side. Without toxic labels, no text counts as toxic.
    """
    def prepared(batch):
        found = [t.encode() for t in batch.column("text").to_pylist()]
        aside = [i for i, t in enumerate(found) if zlib.crc32(t) % ASIDE == 0]
        spoken = dict(zip(aside, languages.predicted([found[i].decode() for i in aside])[0]))
        return {"words": [w.tobytes() for w in word_ids(found)], "toxic": batch.column("toxic"),
                "spoken": pa.array([spoken.get(i) for i in range(len(found))], pa.string())}

    chosen = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    rows = stored(mapped(texts.select("text", "toxic"), prepared, "words binary, toxic int, spoken string"),
                  "labelled_words")
    model = fit_all(rows.where("spoken is null").select("words", "toxic"))

    def level(batch):
        (words, _), = _blocks([batch])
        return {"level": np.round(_logit(model.raw_scores(words)) * LEVELS).astype(np.int32),
                "toxic": batch.column("toxic"), "spoken": batch.column("spoken")}

    levels = mapped(rows.where("spoken is not null"), level, "level int, toxic int, spoken string", "words")
    calibrate(model, levels.groupBy("spoken", "level").agg(
        *[F.count_if(F.col("toxic") == k).alias(name) for k, name in enumerate(("clean", "toxic"))]).toPandas())
    model.languages = languages
    return model


def rate(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every whole text; from one half on it counts as toxic.

    Null and empty texts are texts without words. Rows that repeat an id are texts of their own.
    """
    @F.pandas_udf("double")
    def rate_texts(texts: pd.Series) -> pd.Series:
        out, held, size = [np.zeros(0)], [], 0
        for text in texts.fillna(""):
            held.append(text)
            size += len(text)
            if size > STEP_BYTES:
                out.append(model.scores(held))
                held, size = [], 0
        if held:
            out.append(model.scores(held))
        return pd.Series(np.round(np.concatenate(out).astype(float), 6))

    return docs.select("doc_id", rate_texts("text").alias("score"))
