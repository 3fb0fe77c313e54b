"""Document fingerprints by locally consistent parsing.

A text's characters are grouped into short phrases whose borders depend only on
nearby characters, found by deterministic coin tossing; each phrase gets a name, and
the names are grouped again, up to one name for the whole text. Equal passages
therefore get equal names inside, wherever they stand. A fingerprint is a
sketch of a text's names, so that likeness can be read off two fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.shingles import mix, sketches
from airshed.llm.tables import by_size, stored, text_or_empty

#: Hexadecimal digits of a fingerprint.
DIGITS = 256
#: The first level whose names count; they stand for about 15 characters.
LEVEL = 3
#: Code points that are parsed at a time.
GROUP = 1 << 16
_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)


def _toss_table(n: int) -> np.ndarray:
    """For labels a and b below n at [a, b]: twice the lowest bit where a differs from b, plus a's bit."""
    a, b = np.arange(n)[:, None], np.arange(n)[None]
    diff = (a ^ b) | (1 << 7) * (a == b)
    low = np.log2(diff & -diff).astype(int)
    return (2 * low + (a >> low & 1)).astype(np.uint8)


_TOSS = _toss_table(128).ravel()
#: Phrases hold far fewer names than this.
_PLACE = mix(np.arange(1, 65, dtype=np.uint64))


def _next_level(names: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group each text's names into phrases and name those."""
    edge = of[1:] != of[:-1]
    # Runs of one name become one symbol, so that neighbours differ.
    at = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | edge]))
    run = np.diff(at, append=len(names))
    names, of = names[at], of[at]
    again = np.flatnonzero(run > 1)
    begins = np.concatenate([[True], of[1:] != of[:-1]])
    diff = names.copy()
    diff[1:] ^= names[:-1]
    diff[begins] = ~diff.dtype.type(0)
    low = np.bitwise_count((diff - diff.dtype.type(1)) & ~diff)
    label = 2 * low + (names >> low & names.dtype.type(1)).astype(np.uint8)
    for _ in range(3):
        prior = np.empty_like(label)
        prior[1:] = label[:-1]
        prior[begins] = label[begins] ^ 1
        label = _TOSS[(label.astype(np.uint16) << 7) | prior]
    # A phrase begins at every local maximum of the labels.
    cut = begins.copy()
    cut[1:-1] |= (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:]) & ~begins[2:]
    starts = np.flatnonzero(cut)
    place = np.arange(len(names), dtype=np.int32)
    place -= np.repeat(starts.astype(np.int32), np.diff(starts, append=len(names)))
    parts = names * _ODD + _PLACE[np.minimum(place, len(_PLACE) - 1)]
    parts[again] += run[again].astype(np.uint64) << _U(40)
    parts = mix(parts)
    return np.add.reduceat(parts, starts), of[starts]


def names(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The names that stand for each text (code points): those from LEVEL up, and its top one."""
    of = np.repeat(np.arange(len(texts), dtype=np.int32), [max(1, len(t)) for t in texts])
    now = np.concatenate([t if len(t) else np.array([0x110000], np.uint32) for t in texts])
    kept, owners, level = [], [], 0
    while len(now):
        alone = np.bincount(of, minlength=len(texts))[of] == 1
        take = alone | (level >= LEVEL)
        kept.append(now[take].astype(np.uint64) + _U(level))
        owners.append(of[take])
        now, of, level = now[~alone], of[~alone], level + 1
        if len(now):
            now, of = _next_level(now, of)
    return np.concatenate(kept), np.concatenate(owners)


def _in_groups(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """names() of many texts, some at a time so that arrays stay in the processor's cache."""
    found, owners, start, held = [], [], 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held > GROUP or i + 1 == len(texts):
            part, of = names(texts[start:i + 1])
            found.append(part)
            owners.append(of + start)
            start, held = i + 1, 0
    return np.concatenate(found), np.concatenate(owners)


def fingerprints(texts: list[np.ndarray]) -> np.ndarray:
    """A row of DIGITS small numbers per text."""
    found, of = _in_groups(texts)
    order = np.argsort(of, kind="stable")
    bins = sketches(found[order], np.bincount(of, minlength=len(texts)), DIGITS)
    return (mix(bins) >> _U(60)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of names in common, from 0 to 1, as the rows of two fingerprints show it."""
    return np.clip(((a == b).mean(axis=1) - 1 / 16) / (15 / 16), 0, 1)


def as_text(prints: np.ndarray) -> list[str]:
    return [row.tobytes().decode() for row in np.frombuffer(b"0123456789abcdef", np.uint8)[prints]]


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


_COLUMNS = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _compared(ids: list, texts: list[str], following: list[str]) -> dict:
    """A row for each text beside the one that follows it."""
    own, after = [_points(t) for t in texts], [_points(t) for t in following]
    edited = [np.concatenate([a[:len(a) - len(a) // 2], b[:len(a) // 2]]) for a, b in zip(own, after)]
    # Most followers are the next row's own text.
    chained = all(following[i] == texts[i + 1] for i in range(len(texts) - 1))
    base = fingerprints([*own, after[-1]] if chained else [*own, *after])
    mine, changed = base[:len(own)], fingerprints(edited)
    return {"doc_id": ids, "n_chars": [len(x) for x in own],
            "edited_sha256": [hashlib.sha256(x.tobytes().decode("utf-32-le").encode()).hexdigest() for x in edited],
            "fingerprint": as_text(mine), "edited_fingerprint": as_text(changed),
            "near_edited": likeness(mine, changed),
            "near_next": likeness(mine, base[1:] if chained else base[len(own):])}


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and its edited form whose end is the next document's beginning.

    The last floor(n / 2) of a text's n code points give way to as many of the next document in
    order of doc_id; after the last comes the first. Rows without doc_id come
    first, and rows that share one follow each other in a fixed order. Null texts
    count as empty; a single document is its own successor.
    """
    base = text_or_empty(docs).withColumn("tie", F.xxhash64("text"))
    kind = base.schema["doc_id"].dataType.simpleString()
    names_ = ["doc_id", *(c.split(" ")[0] for c in _COLUMNS.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows that have their successor, and the partition's first and last document."""
        part, held, ids = TaskContext.get().partitionId(), None, None

        def rows(columns: dict, edge: str | None, text: list[str | None]) -> pa.RecordBatch:
            n = len(text)
            arrays = [pa.array(columns["doc_id"], ids)]
            arrays += [pa.array(columns[c]) if c in columns else pa.nulls(n) for c in names_[1:]]
            return pa.RecordBatch.from_arrays(
                [*arrays, pa.array([part] * n), pa.array([edge] * n, pa.string()), pa.array(text, pa.string())],
                [*names_, "part", "edge", "text"]).cast(schema(ids))

        for batch in by_size(batches):
            ids = batch.column("doc_id").type
            keys, texts = (batch.column(c).to_pylist() for c in ("doc_id", "text"))
            if held is None:
                yield rows({"doc_id": keys[:1]}, "first", texts[:1])
            else:
                keys, texts = [held[0], *keys], [held[1], *texts]
            held = keys[-1], texts[-1]
            if len(texts) > 1:
                yield rows(_compared(keys[:-1], texts[:-1], texts[1:]), None, [None] * (len(texts) - 1))
        if held is not None:
            yield rows({"doc_id": [held[0]]}, "last", [held[1]])

    def schema(ids: pa.DataType) -> pa.Schema:
        kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
        return pa.schema([("doc_id", ids), *((c.split(" ")[0], kinds[c.split(" ")[1]]) for c in _COLUMNS.split(", ")),
                          ("part", pa.int64()), ("edge", pa.string()), ("text", pa.string())])

    found = stored(base.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
                   .mapInArrow(run, f"doc_id {kind}, {_COLUMNS}, part long, edge string, text string"),
                   "fingerprints")
    # One row per partition: its last document meets the next partition's first.
    last = found.where("edge = 'last'").select("doc_id", "text", "part")
    parts = last.select("part").withColumns({
        "next": F.lead("part").over(Window.orderBy("part")),
        "least": F.min("part").over(Window.partitionBy())})
    first = found.where("edge = 'first'").select(F.col("part").alias("next"), F.col("text").alias("following"))
    meets = (last.join(parts.select("part", F.coalesce("next", "least").alias("next")), "part")
             .join(first, "next").select("doc_id", "text", "following"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            out = _compared(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "following")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["doc_id"], batch.column("doc_id").type), *(pa.array(out[c]) for c in names_[1:])], names_)

    return (found.where("edge is null").select(*names_)
            .unionByName(meets.mapInArrow(edges, f"doc_id {kind}, {_COLUMNS}")))
