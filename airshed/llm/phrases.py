"""Phrases whose words belong together, from exact counts of all word sequences.

Each task counts in a trie of word ids, one level per word of a phrase, whose leaves are
hashed containers. A full trie is spilled as sorted runs, whole subtrees at a time, and every
partition of subtrees merges its runs. A frequent word sends one entry a run for each
different continuation, so no partition gets more than its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.shingles import mix, word_hashes
from airshed.llm.tables import stored

#: Words of the longest phrase.
LONGEST = 3
LEAST, SHARE, TOP = 10, 50, 2000
#: Words that one trie holds; a word's id within it takes ID_BITS.
TRIE_WORDS, ID_BITS = 1 << 20, 21
#: Bytes of text that are counted at a time, and text behind each partition of subtrees.
STEP_BYTES, PARTITION_BYTES = 8 << 20, 16 << 20
UNKNOWN = "und"
#: Marks that no phrase crosses become line feeds.
_MARKS = bytes(10 if b in b".,;:!?\x0a\x0b\x0c\x0d" else b for b in range(256))
#: Parts into which a language's phrases are dealt before the best of all are chosen.
SALTS = 64
_NODES = "lang string, w1 long, w2 long, w3 long, f long, word string"


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes, np.ndarray]:
    """Each word's hash, start and length in the joined text, that text, and how many words follow in its piece."""
    data = b"\n".join(texts).translate(_MARKS).lower()
    raw = np.frombuffer(data + b"\n", np.uint8)
    gap = (raw == 32) | (raw == 9) | (raw == 10)
    edge = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edge[0::2], edge[1::2]
    piece = np.cumsum(raw == 10)[starts]
    follow = np.zeros(len(starts), np.int8)
    for k in range(1, LONGEST):
        follow[:-k] += piece[k:] == piece[:-k]
    return word_hashes([data])[0], starts, ends - starts, data, follow


def _part(first: np.ndarray, second: np.ndarray, parts: int) -> np.ndarray:
    return (mix(first * np.uint64(0x9E3779B97F4A7C15) + second) % np.uint64(parts)).astype(np.int64)


def _runs(part: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """Sorted entries dealt out by partition, as one compressed run for each."""
    order = np.argsort(part, kind="stable")
    part, columns = part[order], [c[order] for c in columns]
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    pack = zstandard.ZstdCompressor(level=1)
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(part[a]), pack.compress(b"".join(c[a:b].tobytes() for c in columns))


def spilled(texts: list[bytes], parts: int) -> Iterator[tuple[bool, int, int, bytes, list[str] | None]]:
    """Count texts of one language; runs as whether they hold words, partition, entries, data and texts."""
    hashes, starts, sizes, data, follow = words_of(texts)
    for a in range(0, len(hashes), TRIE_WORDS):
        b = min(a + TRIE_WORDS, len(hashes))
        there, first, ids = np.unique(hashes[a:b + LONGEST - 1], return_index=True, return_inverse=True)
        ids, n = np.append(ids + 1, [0] * (LONGEST - 1)).astype(np.int64), b - a
        # A path of ids from the root, where 0 ends it early; sorting the paths lays out the trie.
        path = ids[:n]
        for k in range(1, LONGEST):
            path = path << ID_BITS | np.where(follow[a:b] >= k, ids[k:k + n], 0)
        path, times = np.unique(path, return_counts=True)
        level = [path >> ID_BITS * k & (1 << ID_BITS) - 1 for k in (2, 1, 0)]
        w = [np.append(np.uint64(0), there)[i] for i in level]
        long = level[1] > 0
        columns = [c[long] for c in (*w, times.astype(np.int64))]
        if long.any():
            for part, run in _runs(_part(columns[0], columns[1], parts), columns):
                yield False, part, 0, run, None
        counts = np.bincount(ids[:n] - 1, minlength=len(there))
        used = np.flatnonzero(counts)
        part = _part(there[used], np.uint64(0), parts)
        order = np.argsort(part, kind="stable")
        used, part = used[order], part[order]
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for i, j in zip(edges[:-1], edges[1:]):
            at = first[used[i:j]] + a
            names = [data[s:s + m].decode() for s, m in zip(starts[at].tolist(), sizes[at].tolist())]
            yield True, int(part[i]), j - i, there[used[i:j]].tobytes() + counts[used[i:j]].tobytes(), names


def _summed(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Distinct rows of ``columns`` in order, their summed counts, and where each row first is."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    at = np.flatnonzero(new)
    return [c[at] for c in columns], np.add.reduceat(counts[order], at), order[at]


def _merged(words: bool, runs: list[tuple[bytes, list[str] | None]], least: int) -> dict[str, list]:
    """The nodes of one partition's subtrees that occur ``least`` times or more."""
    def rows(w: list[np.ndarray], f: np.ndarray, names: list) -> dict[str, list]:
        w = [x.view(np.int64).tolist() for x in w] + [[None] * len(f)] * (LONGEST - len(w))
        return {"w1": w[0], "w2": w[1], "w3": w[2], "f": f.tolist(), "word": names}

    if words:
        both = [np.frombuffer(r, np.uint64).reshape(2, -1) for r, _ in runs]
        names = [n for _, found in runs for n in found]
        w, f, at = _summed([np.concatenate([b[0] for b in both])], np.concatenate([b[1] for b in both]).view(np.int64))
        keep = f >= least
        out = rows([w[0][keep]], f[keep], [names[i] for i in at[keep]])
        # The number of all words, rare ones too, is the root's count.
        return {k: v + [{"f": int(f.sum())}.get(k)] for k, v in out.items()}
    unpack = zstandard.ZstdDecompressor()
    part = np.concatenate([np.frombuffer(unpack.decompress(r), np.uint64).reshape(4, -1) for r, _ in runs], axis=1)
    w, f, _ = _summed(list(part[:3]), part[3].view(np.int64))
    pair, f2, _ = _summed(w[:2], f)
    three = (f >= least) & (w[2] != 0)
    out = [rows([x[f2 >= least] for x in pair], f2[f2 >= least], [None] * int((f2 >= least).sum())),
           rows([x[three] for x in w], f[three], [None] * int(three.sum()))]
    return {k: out[0][k] + out[1][k] for k in out[0]}


def frequent(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Words and phrases that occur ``least`` times in a language: ``lang, w1, w2, w3, f, word``.

    w1 to w3 are hashes of the words; ``word`` is given for single words. The row without any
    holds a part of the language's number of words.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(64, size // PARTITION_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0

        def spill() -> Iterator[pa.RecordBatch]:
            for lang, found in held.items():
                for words, part, _, run, names in spilled(found, parts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]), pa.array([part], pa.int64()), pa.array([words]), pa.array([run], pa.binary()),
                         pa.array([names], pa.list_(pa.string()))], ["lang", "part", "words", "run", "names"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                held.setdefault(lang, []).append(text)
                size += len(text)
                if size >= STEP_BYTES:
                    yield from spill()
                    held, size = {}, 0
        yield from spill()

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        lang, _, words = (k.as_py() for k in key)
        found = _merged(words, list(zip(table["run"].to_pylist(), table["names"].to_pylist())), least)
        kinds = {"w1": pa.int64(), "w2": pa.int64(), "w3": pa.int64(), "f": pa.int64(), "word": pa.string()}
        return pa.table({"lang": pa.array([lang] * len(found["f"]), pa.string()),
                         **{k: pa.array(found[k], t) for k, t in kinds.items()}})

    runs = texts.mapInArrow(count, "lang string, part long, words boolean, run binary, names array<string>")
    # As many tasks as partitions, so that a task's share stays the same at any size.
    return runs.repartition(parts, "lang", "part", "words").groupBy("lang", "part", "words").applyInArrow(merge, _NODES)


def _score(a: str, first: str, rest: str) -> Column:
    """Parts per million of a * a / (first * rest), rounded down; whole numbers of up to 38 digits stay exact."""
    return F.expr(f"(cast({a} as decimal(13)) * cast({a} as decimal(13)) * cast(1000000 as decimal(7)))"
                  f" div (cast({first} as decimal(13)) * cast({rest} as decimal(13)))")


def collocations(docs: DataFrame, least: int = LEAST, share: int = SHARE, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of each language's ``top`` phrases of two and three words.

    Of the ways to cut a phrase in two, that with the lowest score counts. A phrase that has
    ``share`` hundredths of its occurrences or more within a longer one is left out. Null texts
    count as empty and a null language as UNKNOWN; every row counts, repeated ones too. A
    language without a frequent phrase has no rows.
    """
    nodes = stored(frequent(docs, least), "phrases")
    total = nodes.where("w1 is null").groupBy("lang").agg(F.sum("f").alias("n"))
    word = nodes.where("w1 is not null and w2 is null").select("lang", "w1", "word", "f")
    pair = nodes.where("w2 is not null and w3 is null").select("lang", "w1", "w2", "f")
    three = nodes.where("w3 is not null").select("lang", "w1", "w2", "w3", F.col("f").alias("a"))

    def named(rows: DataFrame, k: int) -> DataFrame:
        """Add the text and the count of the k-th word."""
        return rows.join(word.select("lang", F.col("w1").alias(f"w{k}"), F.col("word").alias(f"t{k}"),
                                     F.col("f").alias(f"f{k}")), ["lang", f"w{k}"])

    # The three words' own pairs, by which a phrase is cut.
    three = three.join(pair.withColumnRenamed("f", "f12"), ["lang", "w1", "w2"]).join(
        pair.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("f").alias("f23")), ["lang", "w2", "w3"])
    three = stored(three, "triples")
    within = (three.select("lang", "w1", "w2", "a").unionByName(
        three.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
        .groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer")))
    pair = (pair.withColumnRenamed("f", "a").join(within, ["lang", "w1", "w2"], "left")
            .where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True))))
    two = named(named(pair, 1), 2).select(
        "lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"),
        _score("a", "f1", "f2").alias("score"))
    cut = F.least(F.struct(_score("a", "f1", "f23").alias("score"), F.lit(1).alias("k"), F.col("f1").alias("l"), F.col("f23").alias("r")),
                  F.struct(_score("a", "f12", "f3").alias("score"), F.lit(2).alias("k"), F.col("f12").alias("l"), F.col("f3").alias("r")))
    long = named(named(named(three, 1), 2), 3).select(
        "lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", cut.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    rows = two.unionByName(long).withColumn("salt", salt)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*best))).where(F.col("rank") <= top)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return rows.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
