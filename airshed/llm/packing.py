"""Packing of documents into token sequences along a space-filling curve.

Each document's token counts are hashed to a few random projections; documents
are sorted by their cell's place on a Hilbert curve, so that neighbours in a
sequence are alike. A document first fills whole sequences of its own; what is
left of it continues its neighbour's sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from airshed.llm.bpe import codec
from airshed.llm.tables import mapped, stored, text_or_empty

LENGTH = 1024
#: The id that ends every document.
END = 0
AXES, BITS = 3, 10
#: Hashed token slots that the projections read.
SLOTS = 1 << 12
_PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_AXES = np.random.default_rng(7).standard_normal((SLOTS, AXES)).astype(np.float32)


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of cell coordinates (Skilling, 2004)."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            flip = (x[i] >> level & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where(x[-1] & (1 << level), turn ^ ((1 << level) - 1), turn)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level & 1)
    return key


def curve_keys(ids: list[np.ndarray]) -> np.ndarray:
    """Project each document's hashed token vector and find its cell's key."""
    points = np.array([np.bincount(x % SLOTS, minlength=SLOTS).astype(np.float32) for x in ids])
    points = np.log1p(points)
    points = points @ _AXES / np.maximum(np.linalg.norm(points, axis=1), 1e-9)[:, None]
    # The projections are about normal; this logistic curve spreads them evenly.
    cells = (1 << BITS) / (1 + np.exp(-1.702 * points))
    return hilbert_keys(np.minimum(cells.astype(np.int64), (1 << BITS) - 1))


class _Packer:
    """Places one partition's rows, in order, into sequences that no other task uses."""

    def __init__(self, partition: int, length: int):
        self.next_id, self.length = partition << 33, length
        self.open: list[tuple] = []
        self.filled = 0
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, crc, n, total in pieces:
            self.done.append((doc_id, start, n, zlib.crc32(ids) if crc is None else crc, total,
                              self.next_id, offset))
            offset += n
        self.next_id += 1

    def add(self, doc_id, start: int, ids: bytes, crc: int | None, n: int, total: int) -> None:
        if crc is not None:
            self.close([(doc_id, start, ids, crc, n, total)])
            return
        while n:
            take = min(n, self.length - self.filled)
            self.open.append((doc_id, start, ids[:4 * take], None, take, total))
            self.filled += take
            start, ids, n = start + take, ids[4 * take:], n - take
            if self.filled == self.length:
                self.close(self.open)
                self.open, self.filled = [], 0

    def finish(self) -> None:
        """Cut the last, partly filled sequence into ones whose lengths are powers of two."""
        rest, left = self.open, self.filled
        while left:
            room, part = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc_id, start, ids, crc, n, total = rest[0]
                take = min(n, room)
                part.append((doc_id, start, ids[:4 * take], crc, take, total))
                room -= take
                rest = ([(doc_id, start + take, ids[4 * take:], crc, n - take, total)] if take < n else []) + rest[1:]
            self.close(part)
        self.open, self.filled = [], 0


def pack(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """Pack all documents; one row per piece of a document in a sequence.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``. A
    null or empty text is its end mark alone. Rows that repeat a doc_id are
    packed each on its own. Only the last sequences of a partition can be
    shorter than ``length``, and their lengths are powers of two.
    """
    base = text_or_empty(docs)
    kind = base.schema["doc_id"].dataType.simpleString()

    def encoded(batch):
        ids = [np.append(codec(vocabulary).encode(t), END).astype("<u4")
               for t in batch.column("text").to_pylist()]
        keys = np.concatenate([curve_keys(ids[i:i + 256]) for i in range(0, len(ids), 256)])
        out = []
        for doc_id, key, x in zip(batch.column("doc_id").to_pylist(), keys.tolist(), ids):
            whole = len(x) // length * length
            out += [(doc_id, key, i, length, len(x), zlib.crc32(x[i:i + length].tobytes()), None)
                    for i in range(0, whole, length)]
            if whole < len(x):
                out.append((doc_id, key, whole, len(x) - whole, len(x), None, x[whole:].tobytes()))
        doc_id, *rest = zip(*out)
        return {"doc_id": pa.array(doc_id, batch.column("doc_id").type),
                **dict(zip(("key", "start", "n", "total", "crc", "ids"), rest[:4])),
                "crc": pa.array(rest[4], pa.int64()), "ids": pa.array(rest[5], pa.binary())}

    pieces = stored(mapped(base, encoded, f"doc_id {kind}, key long, start long, n long, total long, "
                                          "crc long, ids binary"), "encoded")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, ids = _Packer(TaskContext.get().partitionId(), length), None

        def ready() -> pa.RecordBatch:
            doc_id, *rest = zip(*packer.done)
            packer.done = []
            names = ["doc_id", *(x.split(" ")[0] for x in _PIECE.split(", "))]
            return pa.RecordBatch.from_arrays([pa.array(doc_id, ids), *map(pa.array, rest)], names)

        for batch in batches:
            ids = batch.column("doc_id").type
            for doc_id, start, n, total, crc, data in zip(*map(pa.Array.to_pylist, batch.columns)):
                packer.add(doc_id, start, data, crc, n, total)
            if packer.done:
                yield ready()
        packer.finish()
        if packer.done:
            yield ready()

    # Copies share a key; doc_id deals them to several partitions.
    order = ["key", "doc_id", "start", "crc", "ids"]
    return (pieces.repartitionByRange("key", "doc_id", "start").sortWithinPartitions(*order)
            .select("doc_id", "start", "n", "total", "crc", "ids")
            .mapInArrow(placed, f"doc_id {kind}, {_PIECE}"))
