"""Secrets in texts, and credentials whose parts lie near each other.

Strong findings stand alone: assigned secrets, access identifiers and long hexadecimal
keys. Weak candidates (a name of a user, a random-looking token, an address, any other
assigned secret) are reported only if a part that completes them lies within the same
scope; an interval join over binned positions finds such parts.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import mapped, stored, text_or_empty

#: Code points between two parts that belong together, at most.
SCOPE = 200
#: Kinds in the order in which equal starts are listed; the first three stand alone.
KINDS = ("assign", "access", "hex", "identifier", "token", "endpoint", "weak_assign")
STRONG = 3
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
_PLAIN = (re.compile(rb"AKIA[A-Z0-9]{14,}"), re.compile(rb"[0-9a-f]{16,}"))
_WEAK = (re.compile(rb"(?-i:(?:AKIA|ASIA)[A-Z0-9]{6,})|\b(?:user(?:name)?|login|client_id)\x20*[:=]\x20*[\w.@-]{3,}", re.I),
         re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}(?![A-Za-z0-9+/_=-])"),
         re.compile(rb"\b(?:https?|postgres|mysql|mongodb|redis|s3)://[^\s\"'<>]{4,}", re.I))
#: Short values too, and those with signs that a standalone one may not have.
_WEAK_ASSIGN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[\w+/.=!?@#$%^*~\x80-\xff-]+""", re.I)
#: Which kinds complete each other.
_PAIRS = ((0, 3), (0, 5), (1, 4), (1, 5), (3, 4), (3, 2), (4, 5), (6, 3), (6, 5))


def _mixed(token: bytes) -> bool:
    """Random-looking: letters of both cases and digits."""
    return bool(re.search(rb"\d", token) and re.search(rb"[a-z]", token) and re.search(rb"[A-Z]", token))


def find_parts(text: str) -> tuple[list[tuple], list[tuple]]:
    """Strong and weak parts of a text as ``(start, kind, end)`` in code points, by start and kind."""
    data = text.encode()
    strong = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(data) if m.end(2) - m.start(2) >= 12]
    strong += [(m.start(), k, m.end()) for k, p in enumerate(_PLAIN, 1) for m in p.finditer(data)]
    weak = [(m.start(), k, m.end()) for k, p in enumerate(_WEAK, STRONG) for m in p.finditer(data)
            if k != 4 or _mixed(m.group())]
    # Only a name or an address completes it, so texts without one need no search.
    if any(k in (3, 5) for _, k, _ in weak):
        weak += [(m.start(), 6, m.end()) for m in _WEAK_ASSIGN.finditer(data)]
    weak = [w for w in weak if not any(s[0] < w[2] and w[0] < s[2] for s in strong)] if strong else weak
    if len(data) != len(text) and (strong or weak):
        places, at, count = {}, 0, 0
        for edge in sorted({e for p in (*strong, *weak) for e in (p[0], p[2])}):
            count += len(data[at:edge].decode(errors="ignore"))
            places[edge], at = count, edge
        strong, weak = ([(places[a], k, places[b]) for a, k, b in x] for x in (strong, weak))
    return sorted(strong), sorted(weak)


_PARTS = "array<struct<start:int,kind:int,end:int>>"
_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))


def as_text(parts: Column) -> Column:
    """``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(parts, lambda p: F.concat_ws(
        ":", F.element_at(names, p["kind"] + 1), p["start"], p["end"])), ",")


def _linked(rows: DataFrame, scope: int) -> DataFrame:
    """``text_key, linked``: each text's weak parts that a complementary part accompanies."""
    weak = rows.where(F.size("weak") > 0).select("text_key", "strong", "weak").dropDuplicates(["text_key"])
    parts = weak.select("text_key", F.explode(F.concat("strong", "weak")).alias("p")).select("text_key", "p.*")
    # Parts no further apart than the scope lie in the same bin or in neighbouring ones.
    left = parts.where(F.col("kind") >= STRONG).withColumn(
        "bin", F.explode(F.sequence(F.floor(F.col("start") / scope) - 1, F.floor(F.col("end") / scope) + 1)))
    right = parts.select("text_key", F.col("kind").alias("kind2"), F.col("start").alias("start2"),
                         F.col("end").alias("end2"),
                         F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))).alias("bin"))
    completes = F.lit(False)
    for a, b in _PAIRS:
        completes |= ((F.col("kind") == a) & (F.col("kind2") == b)) | ((F.col("kind") == b) & (F.col("kind2") == a))
    near = (F.col("start2") <= F.col("end") + scope) & (F.col("start") <= F.col("end2") + scope)
    return (left.join(right, ["text_key", "bin"]).where(completes & near)
            .groupBy("text_key").agg(F.collect_set(F.struct("start", "kind", "end")).alias("linked")))


def scan(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id, text_key, strong, spans`` of every document.

    ``strong`` lists the parts that stand alone, ``spans`` these and the linked weak ones,
    each by start and kind; ends are exclusive. Null and empty texts have none.
    ``text_key`` is the text's SHA-256; equal texts have equal findings.
    """
    base = text_or_empty(docs).withColumn("text_key", F.sha2("text", 256))
    kind = base.schema["doc_id"].dataType.simpleString()

    def find(batch):
        strong, weak = zip(*map(find_parts, batch.column("text").to_pylist()))
        as_rows = [[[dict(zip(("start", "kind", "end"), p)) for p in parts] for parts in x] for x in (strong, weak)]
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "strong": pa.array(as_rows[0], _ARROW), "weak": pa.array(as_rows[1], _ARROW)}

    rows = stored(mapped(base, find, f"doc_id {kind}, text_key string, strong {_PARTS}, weak {_PARTS}"), "parts")
    linked = stored(_linked(rows, scope), "linked_parts")
    alone = rows.where(F.size("weak") == 0).select("doc_id", "text_key", "strong", F.col("strong").alias("spans"))
    return alone.unionByName(
        rows.where(F.size("weak") > 0).join(linked, "text_key", "left").select(
            "doc_id", "text_key", "strong",
            F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(_PARTS)))).alias("spans")))


def _without(text: str, spans: list[tuple[int, int]], mark: str) -> str:
    """A text with ``mark`` for each run of overlapping spans, which come by start."""
    out, at = [], 0
    for start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, mark: str = "[REDACTED]", scope: int = SCOPE) -> DataFrame:
    """The documents with every reported span of ``text`` replaced by ``mark``; other columns stay."""
    spans = stored(scan(docs, scope).where(F.size("spans") > 0).select("text_key", "spans")
                   .dropDuplicates(["text_key"]), "spans")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _without(t, [(p["start"], p["end"]) for p in parts], mark)
                          for t, parts in zip(texts, found)], dtype=object)

    # Kept in one column, the rows' own names can't clash with those of the spans.
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                        F.sha2(F.coalesce(docs["text"], F.lit("")), 256).alias("text_key"))
    rows, some = keyed.join(spans, "text_key", "left"), F.col("spans").isNotNull()
    clean = cut(F.when(some, F.col("row")["text"]), F.coalesce("spans", F.array().cast(_PARTS)))
    return rows.select("row", F.when(some, clean).otherwise(F.col("row")["text"]).alias("clean")).select(
        *[F.col("clean").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
