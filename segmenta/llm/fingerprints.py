"""Document fingerprints from a randomised edit embedding.

A shared random walk reads a stretch of text character by character: at each step a fixed coin for
(step, character) says whether to move on or to read the character again. Two walks over slightly
edited texts fall into step again soon after an edit, so edit distance becomes Hamming distance.
Stretches begin at winnowed places of the text, so an edit changes only those around it. Sampled
steps of a walk make its code, and a fingerprint keeps the least code in each of 64 slots.

Characters are the bytes of the UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from segmenta.llm.codes import SEGMENT, SYMBOLS, Sums, Texts, mix, owners, sliding_min, texts
from segmenta.llm.repeats import PLACES
from segmenta.llm.scratch import saved

#: Steps of a walk (about half as many characters), the steps that are sampled, and the coins.
STEPS, SAMPLED, GRAM = 96, 24, 8
_random = np.random.default_rng(1)
COINS = _random.integers(0, 2, (STEPS, 256), dtype=np.int64)
SAMPLE = np.sort(_random.choice(STEPS, SAMPLED, replace=False))
WEIGHTS = _random.integers(1, 2**63, STEPS, dtype=np.uint64) | np.uint64(1)
SLOTS, DIGITS = 64, 4
EMPTY, NONE = "0" * DIGITS, np.uint64(2**64 - 1)
#: Fingerprints of a band that one task compares others with; larger bands are split.
MEMBERS = 1000


def _anchors(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where walks begin, and in which text: at its start, and at the least gram of every stretch."""
    width, found, own = STEPS // 2, [part.offsets[:-1]], owners(part.offsets)
    for at in range(0, len(part.data) - width + 1, SEGMENT):
        end = at + SEGMENT + width - 1
        grams, some = Sums(SYMBOLS[part.data[at:end]]).windows(GRAM), own[at:end]
        packed = (grams & ~PLACES) | np.arange(len(grams), dtype=np.uint64)
        least = sliding_min(packed, width - GRAM + 1)
        inside = some[: len(least)] == some[width - 1 :]
        found.append(np.unique(least[inside] & PLACES).astype(np.int64) + at)
    texts_of = [np.arange(len(part)), *(own[more] for more in found[1:])]
    return np.concatenate(found), np.concatenate(texts_of)


def walk_codes(part: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The code of the walk from each start; past the end of its text a walk reads zeros."""
    data = np.append(part.data, 0).astype(np.uint8)
    at, codes, sampled = starts.copy(), np.zeros(len(starts), np.uint64), set(SAMPLE.tolist())
    for step in range(int(SAMPLE[-1]) + 1):
        read = np.where(at < ends, data[np.minimum(at, len(part.data))], 0)
        if step in sampled:
            codes += SYMBOLS[read] * WEIGHTS[step]
        at += COINS[step][read]
    return mix(codes)


def fingerprint_texts(column: pa.Array) -> pa.Array:
    """The fingerprint of each text, 64 slots of four hexadecimal digits; null counts as empty."""
    found = []
    for part in texts(column):
        starts, own = _anchors(part)
        codes = walk_codes(part, starts, part.offsets[own + 1])
        slots = np.full((len(part), SLOTS), NONE)
        np.minimum.at(slots, (own, (codes % np.uint64(SLOTS)).astype(np.int64)), codes)
        short = np.where(slots == NONE, 0, (slots >> np.uint64(6)) % np.uint64(65535) + np.uint64(1)).astype(">u2")
        found += [row.tobytes().hex() for row in short]
    return pa.array(found, pa.string())


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Column of fingerprints for a column of texts."""
    return fingerprint_texts(text)


def likeness(a: str, b: str) -> Column:
    """Share of equal slots among those that either fingerprint fills, from 0 to 1."""
    each = F.lit(f"(.{{{DIGITS}}})")
    filled = F.zip_with(F.regexp_extract_all(a, each), F.regexp_extract_all(b, each),
                        lambda x, y: F.when((x != EMPTY) | (y != EMPTY), x == y))
    return F.size(F.filter(filled, lambda same: same)) / F.size(F.array_compact(filled))


def _alike(pairs: DataFrame, least: float) -> DataFrame:
    """One verified earlier document for each fingerprint that has any among the pairs: own, other, likeness."""
    like = pairs.withColumn("likeness", likeness("own", "theirs")).where(F.col("likeness") >= least)
    return like.groupBy("own").agg(F.min(F.struct("other", "likeness")).alias("found")).select("own", "found.*")


def similar_documents(docs: DataFrame, least: float = 0.75, band: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that look like an earlier one (of a smaller id), with that one's id and their likeness.

    Equal fingerprints count as one from the start. The others are cut into bands of `band` slots and
    compared, on all slots, with those that have a band in common: first with the one of the smallest id
    there, which settles most of a large group, then, if none was like enough, with every earlier one.
    Returns `id`, other, likeness, one row for each such document. Documents without an id are left out.
    """
    prints = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), fingerprint(text).alias("own"))
    prints = saved(prints.where(F.col("own") != EMPTY * SLOTS).distinct(), "fingerprints")
    distinct = prints.groupBy("own").agg(F.min("id").alias("id"))
    size = band * DIGITS
    bands = F.transform(F.sequence(F.lit(0), F.lit(SLOTS // band - 1)), lambda i: F.struct(i.alias("band"), F.substring(F.col("own"), i * size + 1, F.lit(size)).alias("slots")))
    keys = saved(distinct.select("id", "own", F.explode(bands).alias("key")).where(F.col("key.slots") != EMPTY * band), "bands")
    parts = F.ceil(F.count("*") / MEMBERS).cast("int").alias("parts")
    shared = keys.groupBy("key").agg(F.min(F.struct("id", "own")).alias("first"), parts, F.count("*").alias("n")).where("n > 1")
    members = saved(keys.join(shared, "key"), "members")

    settled = saved(_alike(members.where("first.id < id").select("own", F.col("first.id").alias("other"), F.col("first.own").alias("theirs")), least), "settled")
    apart = members.where("first.id < id").join(settled.select("own"), "own", "left_anti")
    apart = apart.select("key", "id", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    earlier = members.select("key", F.col("id").alias("other"), F.col("own").alias("theirs"), F.expr("cast(pmod(xxhash64(own), parts) as int)").alias("part"))
    late = _alike(apart.join(earlier, ["key", "part"]).where("other < id").select("own", "other", "theirs"), least)

    # A copy looks like the first document of its fingerprint, and that one like what was found.
    found = distinct.withColumnRenamed("id", "first").join(settled.unionByName(late), "own", "left")
    copy = F.col("first") < F.col("id")
    out = prints.join(found, "own").where(copy | F.col("other").isNotNull())
    rows = out.select("id", F.when(copy, F.struct(F.col("first").alias("other"), F.lit(1.0).alias("likeness"))).otherwise(F.struct("other", "likeness")).alias("found"))
    return rows.groupBy("id").agg(F.min("found").alias("found")).select(F.col("id").alias(id), "found.*")
