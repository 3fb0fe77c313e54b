"""Byte-level BPE encoding and decoding of whole texts by tree concatenation.

A long text is cut into leaves that tasks encode in parallel. Neighbouring parts
are then joined pairwise up a tree: the tokens around each join are encoded again
in a window that grows until its outermost tokens equal those of both sides. From
there on every adjacent pair of tokens is one that the encoder itself produced,
so the joined ids are those of the undivided text.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import mapped, text_or_empty

#: Code points of one leaf.
LEAF = 1 << 15
#: Tokens on either side of a join that the first window covers.
WINDOW = 8
#: Tokens that must agree at both ends of a window.
AGREE = 2
_SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
          r"|\s++$|\s+(?!\S)|\s")


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """The encoder and decoder of one byte-level BPE vocabulary file (.json)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = _printable_bytes()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks,
                                      special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        return self._bpe.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)

    def decode(self, ids: np.ndarray) -> str:
        return self._bpe.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")

    def _window(self, ids: np.ndarray) -> np.ndarray | None:
        """The ids encoded anew; None if their bytes begin or end inside a character."""
        try:
            return self.encode(self._bpe.decode_bytes(ids.tolist()).decode("utf-8"))
        except UnicodeDecodeError:
            return None

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two neighbouring texts' concatenation from the ids of each."""
        k = WINDOW
        while True:
            i, j = max(0, len(left) - k), min(len(right), k)
            new = self._window(np.concatenate([left[i:], right[:j]]))
            if new is not None and (
                    (i == 0 or np.array_equal(new[:AGREE], left[i:i + AGREE]))
                    and (j == len(right) or np.array_equal(new[-AGREE:], right[j - AGREE:j]))):
                return np.concatenate([left[:i], new, right[j:]])
            k *= 2

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """Join neighbours pairwise until one part is left."""
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                     for i in range(0, len(parts), 2)]
        return parts[0]


@lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    """One codec per Python process and file."""
    return Codec(path)


def _binary(ids: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tobytes() for x in ids], pa.binary())


def encode(docs: DataFrame, vocabulary: str, leaf: int = LEAF) -> DataFrame:
    """Encode every text: ``doc_id, n_tokens, ids`` (little-endian unsigned 32-bit).

    The special tokens' own strings become their ids. Null and empty texts have
    no ids; repeated rows and null ids stay rows of their own. Texts of more than
    ``leaf`` code points are encoded once per distinct text.
    """
    base = text_or_empty(docs)
    parts = "n_tokens long, ids binary"

    def whole(batch):
        ids = [codec(vocabulary).encode(t) for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "n_tokens": [len(x) for x in ids],
                "ids": _binary(ids)}

    def leaves(batch):
        out = [(d, i // leaf, t[i:i + leaf]) for d, t in zip(*map(pa.Array.to_pylist, batch.columns))
               for i in range(0, len(t), leaf)]
        digest, at, text = zip(*out)
        return {"digest": digest, "leaf": at, "text": text}

    def part(batch):
        texts = batch.column("text").to_pylist()
        return {"digest": batch.column("digest"), "leaf": batch.column("leaf"),
                "ids": _binary([codec(vocabulary).encode(t) for t in texts])}

    def joined(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("leaf")
        ids = codec(vocabulary).join_all(
            [np.frombuffer(x, "<u4") for x in rows.column("ids").to_pylist()])
        return pa.table({"digest": rows.column("digest")[:1], "n_tokens": [len(ids)],
                         "ids": _binary([ids])})

    kind = base.schema["doc_id"].dataType.simpleString()
    short = mapped(base.where(F.length("text") <= leaf), whole, f"doc_id {kind}, {parts}")
    long = base.where(F.length("text") > leaf).withColumn("digest", F.sha2("text", 256))
    pieces = mapped(long.select("digest", "text"), leaves, "digest string, leaf long, text string")
    encoded = (mapped(pieces.dropDuplicates(["digest", "leaf"]), part,
                      "digest string, leaf long, ids binary")
               .groupBy("digest").applyInArrow(joined, f"digest string, {parts}"))
    return short.unionByName(
        long.select("doc_id", "digest").join(encoded, "digest").drop("digest"))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ids; broken characters become U+FFFD."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def texts(batch):
        ids = batch.column("ids").to_pylist()
        return {"doc_id": batch.column("doc_id"), "n_tokens": batch.column("n_tokens"),
                "ids": batch.column("ids"),
                "decoded": [codec(vocabulary).decode(np.frombuffer(x, "<u4")) for x in ids]}

    return mapped(encoded.select("doc_id", "n_tokens", "ids"), texts,
                  f"doc_id {kind}, n_tokens long, ids binary, decoded string", "ids")
