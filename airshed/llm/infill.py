"""Fill-in-the-middle texts from seekable compressed frames.

A text is stored as independent zstandard frames that know how many lines end before them.
To cut it after some line, only the frame with that line's end is decompressed; the others are
copied as they are, in their new order. The result is again a run of frames, which any
zstandard reader streams.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from airshed.llm.tables import mapped, stored, text_or_empty

#: Bytes of text in a frame.
FRAME = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
_FRAMES = "array<struct<lines: long, chars: long, data: binary>>"
_ARROW = pa.list_(pa.struct([("lines", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))


def frames(text: bytes, size: int = FRAME) -> list[dict]:
    """Frames of about ``size`` bytes, none of which ends within a character.

    ``lines`` and ``chars`` count the line ends and characters before a frame.
    """
    out, at, lines, chars = [], 0, 0, 0
    pack = zstandard.ZstdCompressor(level=1)
    while at < len(text):
        end = min(at + size, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        part = text[at:end]
        out.append({"lines": lines, "chars": chars, "data": pack.compress(part)})
        at, lines, chars = end, lines + part.count(b"\n"), chars + len(part.decode())
    return out


def streamed(data: bytes) -> Iterator[bytes]:
    """The text of a run of frames, a part at a time."""
    with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True) as reader:
        while part := reader.read(FRAME):
            yield part


def digest(data: bytes) -> str:
    """SHA-256 of the text of a run of frames."""
    out = hashlib.sha256()
    for part in streamed(data):
        out.update(part)
    return out.hexdigest()


def restored(data: bytes, form: str) -> bytes:
    """The original text of a transformed one, which holds each mark once."""
    text = b"".join(streamed(data))
    if form == PLAIN:
        return text
    rest, middle = text.split(MIDDLE)
    if form == PSM:
        prefix, suffix = rest.removeprefix(PREFIX).split(SUFFIX)
    else:
        suffix, prefix = rest.removeprefix(SUFFIX).split(PREFIX)
    return prefix + middle + suffix


def _cut(parts: list[dict], line: int, n: int, chars: int) -> tuple[int, int, int]:
    """Frame, byte in it and character of the text at which ``line`` of ``n`` lines have ended."""
    if line == n:
        return len(parts), 0, chars
    if not line:
        return 0, 0, 0
    k = max(i for i, p in enumerate(parts) if p["lines"] < line)
    text, at = zstandard.decompress(parts[k]["data"]), 0
    for _ in range(line - parts[k]["lines"]):
        at = text.index(b"\n", at) + 1
    return k, at, parts[k]["chars"] + len(text[:at].decode())


def _between(parts: list[dict], start: tuple, end: tuple) -> list[bytes]:
    """Frames of the text between two cuts; only those that a cut divides are packed anew."""
    (i, a, _), (j, b, _) = start, end
    out = []
    for k in range(i, min(j + 1, len(parts))):
        first, last = a if k == i else 0, b if k == j else None
        if first == 0 and last is None:
            out.append(parts[k]["data"])
        elif last != first:
            out.append(zstandard.compress(zstandard.decompress(parts[k]["data"])[first:last], 1))
    return out


def transformed(doc_id: object, parts: list[dict], n: int, chars: int, marked: bool,
                seed: int, plain: int, spm: int) -> dict:
    """One text with its middle moved to the end, cut where hashes of ``seed`` and its id say."""
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(key[i:i + 8], 16) for i in range(0, 32, 8)]
    if not parts or marked or h[2] % 100 < plain:
        return {"form": PLAIN, "prefix_chars": None, "middle_chars": None, "output": b"".join(p["data"] for p in parts)}
    first, last = (_cut(parts, k, n, chars) for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
    prefix, middle = _between(parts, (0, 0, 0), first), _between(parts, first, last)
    suffix = _between(parts, last, (len(parts), 0, chars))
    p, s, m = (zstandard.compress(mark, 1) for mark in (PREFIX, SUFFIX, MIDDLE))
    form = SPM if h[3] % 100 < spm else PSM
    order = [s, *suffix, p, *prefix] if form == SPM else [p, *prefix, s, *suffix]
    return {"form": form, "prefix_chars": first[2], "middle_chars": last[2] - first[2],
            "output": b"".join([*order, m, *middle])}


def framed(docs: DataFrame, size: int = FRAME) -> DataFrame:
    """Store every whole text as frames: ``doc_id, n, chars, marked, frames``.

    ``n`` counts lines, the last with or without an end; ``marked`` texts hold a mark already.
    Null texts count as empty, and an empty text has no frames.
    """
    base = text_or_empty(docs)
    kind = base.schema["doc_id"].dataType.simpleString()

    def pack(batch):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        return {"doc_id": batch.column("doc_id"),
                "n": [t.count(b"\n") + (t[-1:] not in (b"", b"\n")) for t in texts],
                "chars": [len(t.decode()) for t in texts],
                "marked": [any(mark in t for mark in (PREFIX, SUFFIX, MIDDLE)) for t in texts],
                "frames": pa.array([frames(t, size) for t in texts], _ARROW)}

    return stored(mapped(base, pack, f"doc_id {kind}, n long, chars long, marked boolean, frames {_FRAMES}"), "frames")


def fill_in_middle(docs: DataFrame, seed: int = 7, plain: int = 0, spm: int = 50, size: int = FRAME) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output``: the new texts as zstandard frames.

    ``plain`` hundredths of the texts stay as they are, as do empty ones and those that hold a
    mark; of the others, ``spm`` hundredths give their suffix first. Rows that repeat an id are
    cut by the same hashes.
    """
    base = framed(docs, size)
    kind = base.schema["doc_id"].dataType.simpleString()

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = batch.slice(i, 256)
                found = [transformed(r["doc_id"], r["frames"], r["n"], r["chars"], r["marked"], seed, plain, spm)
                         for r in rows.to_pylist()]
                kinds = {"form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary()}
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("n"), *[pa.array([f[k] for f in found], t) for k, t in kinds.items()]],
                    ["doc_id", "n", *kinds])

    return base.mapInArrow(move, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
