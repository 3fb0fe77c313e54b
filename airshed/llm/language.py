"""Language identification with a blended-spectrum string kernel.

A text is the set of its byte n-grams of 1 to 4 bytes, hashed to SLOTS. The kernel of
two texts is the cosine of their sets. One-versus-rest kernel ridge regression
over Nystroem landmarks learns the languages from every labelled text; scoring is a batch of
matrix products. The n-grams of a long text would fill all slots, so it is learned and scored in
pieces that together cover it, each weighing by its length.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import by_size, label_counts, mapped, picked, summed

GRAMS = 4
SLOTS = 1 << 13
#: Bytes of a piece, at most.
PIECE = 1 << 14
RIDGE = 1e-3
#: Landmarks, to which all texts are compared, of each language and of all together, at most.
LANDMARKS_PER_LANGUAGE, LANDMARKS_ALL = 64, 1024
UNKNOWN = "und"
#: Bytes of text, and so n-grams, at which a low score says half of what it can.
EVIDENCE = 64


def lettered(text: str) -> bool:
    """Whether any character is a letter; number forms such as ² and Ⅷ are none."""
    return any(map(str.isalpha, text))


def pieces(text: bytes) -> list[bytes]:
    """Pieces of about equal length that hold every n-gram of the text."""
    n = max(1, -(-len(text) // PIECE))
    cuts = [len(text) * i // n for i in range(n + 1)]
    return [text[a:b + GRAMS - 1] for a, b in zip(cuts, cuts[1:])]


def gram_sets(texts: list[bytes]) -> np.ndarray:
    """A row of zeros and ones per text: which slots its n-grams reach."""
    out = np.zeros((len(texts), SLOTS), dtype=np.float32)
    for row, text in zip(out, texts):
        data = np.frombuffer(text, np.uint8).astype(np.uint32)
        code = np.zeros(len(data), np.uint32)
        for n in range(1, min(GRAMS, len(data)) + 1):
            code = (code[:len(data) - n + 1] << np.uint32(8)) | data[n - 1:]
            row[((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(19)] = 1
    return out


def _kernel(sets: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of the sets' sizes."""
    size = np.sqrt(np.maximum(sets.sum(1), 1))[:, None] * np.sqrt(landmarks.sum(1))[None]
    return (sets @ landmarks.T) / size


def likenesses(texts: list[str], landmarks: np.ndarray) -> np.ndarray:
    """Each whole text's kernel with every landmark, the mean over its pieces."""
    parts = [(i, p) for i, t in enumerate(texts) for p in pieces(t.lower().encode())]
    of, size = np.array([i for i, _ in parts]), np.array([len(p) for _, p in parts], np.float32)
    size /= np.maximum(np.bincount(of, size), 1)[of]
    out = np.zeros((len(texts), len(landmarks)), np.float32)
    for at in range(0, len(parts), 256):
        rows = slice(at, at + 256)
        np.add.at(out, of[rows], _kernel(gram_sets([p for _, p in parts[rows]]), landmarks) * size[rows, None])
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """A probability-like share per text and language."""
        raw = likenesses(texts, self.landmarks) @ self.weights
        share = np.exp(6.0 * (raw - raw.max(axis=1, keepdims=True)))
        return share / share.sum(axis=1, keepdims=True)

    def predicted(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Each text's likeliest language and its share; UNKNOWN and 0 without a letter."""
        lang, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        with_letters = [i for i, t in enumerate(texts) if lettered(t)]
        for at in range(0, len(with_letters), 256):
            rows = with_letters[at:at + 256]
            shares = self.scores([texts[i] for i in rows])
            for i, best, share in zip(rows, shares.argmax(axis=1), shares.max(axis=1)):
                lang[i], score[i] = self.languages[best], share
        return lang, score


def _landmarks(rows: DataFrame, counts: dict[str, int], most: int) -> np.ndarray:
    """N-gram sets of up to ``most`` texts of each language, of a long one from a piece anywhere in it."""
    def piece(text: bytes) -> bytes:
        parts = [p for p in pieces(text) if lettered(p.decode(errors="ignore"))]
        return parts[zlib.crc32(text) % len(parts)]

    def sets(batch):
        found = gram_sets([piece(t.lower().encode()) for t in batch.column("text").to_pylist()])
        return {"lang": batch.column("lang"),
                "grams": [np.packbits(x.astype(bool)).tobytes() for x in found]}

    found = sorted(map(tuple, mapped(picked(rows, "lang", most + 16, counts), sets, "lang string, grams binary").collect()))
    rng, of = np.random.default_rng(0), np.array([lang for lang, _ in found])
    chosen = np.concatenate([rng.permutation(np.flatnonzero(of == k))[:most] for k in sorted(counts)])
    return np.unpackbits(np.array([np.frombuffer(found[i][1], np.uint8) for i in chosen]), axis=1).astype(np.float32)


def train(labelled: DataFrame, landmarks: int = LANDMARKS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id, text, lang``; rows without text, letters or language teach nothing.

    All others count, each language weighing the same however many texts it has. The texts are
    compared to the landmarks where they lie, and only sums over them reach the driver.
    """
    rows = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("doc_id", "text", "lang")
    counts = label_counts(rows, "lang")
    languages = sorted(counts)
    if not languages:
        return LanguageModel([UNKNOWN], np.ones((1, SLOTS), np.float32), np.zeros((1, 1), np.float32))
    marks = _landmarks(rows, counts, min(landmarks, max(1, LANDMARKS_ALL // len(languages))))
    share = {k: 1 / n / len(languages) for k, n in counts.items()}

    def products(batches):
        """Of the likenesses with each other, and with the languages as 1 and -1."""
        out = np.zeros((len(marks), len(marks) + len(languages)))
        for batch in by_size(batches):
            langs, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            near, weight = likenesses(texts, marks).astype(float), np.array([share[k] for k in langs])
            y = np.where(np.array(langs)[:, None] == np.array(languages), 1.0, -1.0)
            out += (near * weight[:, None]).T @ np.concatenate([near, y], axis=1)
        return out.ravel()

    both = summed(rows.select("text", "lang"), products, len(marks) * (len(marks) + len(languages)))
    near, toward = np.split(both.reshape(len(marks), -1), [len(marks)], axis=1)
    solved = np.linalg.lstsq(near + RIDGE * _kernel(marks, marks), toward, rcond=None)[0]
    return LanguageModel(languages, marks, solved.astype(np.float32))


def predictor(model: LanguageModel):
    """A vectorised function of a text column: ``struct<lang_pred, score>``."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score = model.predicted(texts.fillna("").tolist())
        return pd.DataFrame({"lang_pred": lang, "score": score})

    return predict


def least_score(model: LanguageModel, labelled: DataFrame) -> float:
    """The score below which a text resembles none of the languages.

    It lies a quarter of the way from chance to what all but a hundredth of the labelled
    texts reach, so that clumsy texts of a language stay above it. Every labelled text counts,
    with its score to four places, so that there are few distinct scores however many texts.
    """
    chance = 1 / len(model.languages)
    rows = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    scores = rows.select(F.round(predictor(model)("text")["score"], 4).alias("score"))
    reached = scores.agg(F.percentile("score", 0.01)).first()[0]
    return chance if reached is None else chance + 0.25 * max(0.0, reached - chance)


def resembles(model: LanguageModel, least: float, text: str = "text") -> Column:
    """Whether a text resembles one of the languages: it has a letter and scores high enough.

    The more n-grams a text gives as evidence, the closer the score it needs is to ``least``;
    with few, it may be as low as chance.
    """
    found, size, chance = predictor(model)(text), F.octet_length(text), 1 / len(model.languages)
    needed = chance + max(0.0, least - chance) * size / (size + EVIDENCE)
    return (found["score"] > 0) & (found["score"] >= needed - 1e-6)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text.

    A text that is null, empty or without a letter is ``und`` with score 0. Ties go
    to the language that comes first in the alphabet.
    """
    return docs.select("doc_id", predictor(model)("text").alias("found")).select("doc_id", "found.*")
