"""Token counts of whole texts without producing their ids.

The vocabulary splits texts at white space, so a text has as many tokens as its
words have one by one. Documents are reduced to dictionary-coded word
frequencies; every distinct word is tokenised once; the joined lengths are then
summed per document.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airshed.llm.tables import by_size, stored, text_or_empty

#: Bytes of text whose documents share one dictionary of words.
CHUNK_BYTES = 32 << 20
#: Words that the tokenizer gets at a time.
WORDS = 20_000


@lru_cache(maxsize=4)
def _tokenizer(path: str) -> Tokenizer:
    out = Tokenizer.from_file(path)
    out.no_truncation()
    out.no_padding()
    return out


class _Chunk:
    """Documents with their word frequencies, as indexes into one list of words."""

    def __init__(self):
        self.words: dict[bytes, int] = {}
        self.docs, self.sizes, self.n_words, self.index, self.times = [], [], [], [], []
        self.held = 0

    def add(self, doc_id, text: str) -> None:
        data = text.encode()
        freq = Counter(data.split())
        place = self.words
        index = np.fromiter((place.setdefault(w, len(place)) for w in freq), "u4", len(freq))
        # In order, an index is stored as its distance from the one before, which is mostly small.
        order = np.argsort(index)
        self.index.append(np.diff(index[order], prepend=np.uint32(0)))
        self.times.append(np.fromiter(freq.values(), "u4", len(freq))[order])
        self.docs.append(doc_id)
        self.sizes.append(len(data))
        self.n_words.append(len(freq))
        self.held += len(data)

    def row(self) -> dict:
        def pack(parts: list[np.ndarray]) -> bytes:
            """Compressed plane by plane: the high bytes are nearly all zero."""
            data = np.concatenate([*parts, np.zeros(0, "u4")]).astype("<u4")
            return zlib.compress(data.view("u1").reshape(-1, 4).T.tobytes(), 1)

        index, times = pack(self.index), pack(self.times)
        name = hashlib.blake2b(repr(self.docs).encode() + index + times, digest_size=8)
        name.update(b" ".join(self.words))
        return {"chunk": int.from_bytes(name.digest(), "little", signed=True),
                "doc_id": self.docs, "n_bytes": self.sizes, "n_words": self.n_words,
                "index": index, "times": times, "words": list(self.words)}


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), "u1").reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def word_frequencies(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per chunk of documents: their ids, sizes, word frequencies and words."""
    base = text_or_empty(docs)
    kind = base.schema["doc_id"].dataType.simpleString()
    schema = (f"chunk long, doc_id array<{kind}>, n_bytes array<long>, n_words array<long>, "
              "index binary, times binary, words array<binary>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = None

        def emit(chunk: _Chunk) -> pa.RecordBatch:
            row = {k: [v] for k, v in chunk.row().items()}
            row["doc_id"] = pa.array(row["doc_id"], pa.list_(ids))
            return pa.RecordBatch.from_pydict(row)

        chunk = _Chunk()
        for batch in by_size(batches):
            ids = batch.column("doc_id").type
            for doc_id, text in zip(*map(pa.Array.to_pylist, batch.columns)):
                chunk.add(doc_id, text)
            if chunk.held >= chunk_bytes:
                yield emit(chunk)
                chunk = _Chunk()
        if chunk.docs:
            yield emit(chunk)

    return base.mapInArrow(run, schema)


def piece_counts(listed: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens of each listed word: ``chunk, length``, a place and a number of tokens in one.

    All places of a word come to one task in a row, so that the word is tokenised once and
    its length joined to each of them; they are as many as the chunks that hold it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, length = None, 0
        for batch in batches:
            for i in range(0, len(batch), WORDS):
                part = batch.slice(i, WORDS)
                coded = part.column("word").dictionary_encode()
                words = coded.dictionary.to_pylist()
                # The first word may be the one that ended the slice before.
                new = words[words[0] == last:]
                found = _tokenizer(vocabulary).encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
                sizes = np.array([length] * (words[0] == last) + [len(x) for x in found], np.int64)
                last, length = words[-1], sizes[-1]
                places = part.column("at").to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("chunk"), pa.array(places + (sizes[coded.indices.to_numpy()] << 32))],
                    ["chunk", "length"])

    return (listed.repartition("word").sortWithinPartitions("word")
            .mapInArrow(run, "chunk long, length long"))


def count_tokens(docs: DataFrame, vocabulary: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document.

    ``vocabulary`` is a tokenizer file whose splitting drops white space. Null and
    empty texts have no tokens; repeated rows and null ids stay rows of their own.
    A word occurs once per chunk, however frequent it is, which bounds the rows
    that share a join key.
    """
    chunks = stored(word_frequencies(docs, chunk_bytes), "word_frequencies")
    kind = chunks.schema["doc_id"].dataType.elementType.simpleString()
    # Fewer than 2 ** 32 words in a chunk, each of under 2 ** 31 tokens.
    lengths = (piece_counts(chunks.select("chunk", F.posexplode("words").alias("at", "word")), vocabulary)
               .groupBy("chunk").agg(F.collect_list("length").alias("lengths")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                packed = np.array(row["lengths"] or [], np.int64)
                pieces = np.zeros(len(packed), np.int64)
                pieces[packed & 0xFFFFFFFF] = packed >> 32
                n_words = np.array(row["n_words"], np.int64)
                ends = np.cumsum(n_words)
                index = np.concatenate([[0], np.cumsum(_unpack(row["index"]))])
                index = index[1:] - np.repeat(index[ends - n_words], n_words)
                sums = np.concatenate([[0], np.cumsum(pieces[index] * _unpack(row["times"]))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_id"], batch.schema.field("doc_id").type.value_type),
                     pa.array(row["n_bytes"], pa.int64()),
                     pa.array(sums[ends] - sums[ends - n_words], pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    return (chunks.drop("words").join(lengths, "chunk", "left")
            .mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long"))
