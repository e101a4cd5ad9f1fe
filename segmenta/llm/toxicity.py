"""Toxicity of documents from a weighted lexicon, learned from labelled documents.

Texts are folded first: letters of other alphabets that look Latin, and digits and signs written
for letters, become plain letters. Terms are beginnings of words, so that one entry covers a stem
with all its endings. A term's weight is its log odds between toxic and clean labelled documents.
One Aho-Corasick automaton finds all terms in a text, and the phrases in which they are harmless.
The score is a logistic function of the weight found, as such and for the length of the text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.scratch import frugal, small_batches

#: Look-alikes: Cyrillic and Greek letters, then digits and signs. l, 1 and ! all become i.
LOOKALIKES = dict(zip("авеіјкмнорсѕтухԁαβεικνορτυχ", "abeijkmhopcstyxdabeikvoptux", strict=True)) | dict(zip("013457@$!|l", "oieastasiii", strict=True))
FOLD = str.maketrans(dict.fromkeys("\t\n\v\f\r\"#%&'()*+,-./:;<=>?[\\]^_`{}~ ", " ") | LOOKALIKES)
#: Phrases in which a term says nothing about anyone. Others are learned from the labels.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "take out the trash", "clown fish", "circus clown", "pond scum")
SHORTEST, LONGEST = 3, 8


def fold(text: str) -> str:
    """Lower case, look-alikes replaced, words apart by spaces, with a space in front."""
    return " " + text.lower().translate(FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, phrases that excuse them, and the logistic coefficients."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    coefficients: tuple[float, ...] = (-4.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            folded = fold(phrase)
            found.add_word(folded, (len(folded), 0.0))
        for term, weight in self.terms.items():
            found.add_word(" " + term, (len(term) + 1, weight))
        found.make_automaton()
        return found


def _features(automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, float]:
    """Weight found in a text, and the same for its length; each word counts once, by its heaviest term."""
    folded, found, excused = fold(text or ""), {}, []
    if len(automaton):
        for end, (length, weight) in automaton.iter(folded):
            start = end - length + 1
            if weight:
                found[start] = max(weight, found.get(start, 0.0))
            else:
                excused.append((start, end))
    total = sum(w for at, w in found.items() if not any(a <= at <= b for a, b in excused))
    return math.log1p(total), math.log1p(100 * total / (folded.count(" ") + 50))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            words = set(fold(text or "").split())
            counts[toxic].update({w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)], ["term", "clean", "toxic"])


def _count_phrases(shares: dict[str, float]):
    """Documents with each pair of neighbouring words of which one begins with a term, and the term's share of toxic documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                words = fold(text or "").split()
                hits = [max((shares.get(w[:n], 0.0) for n in range(SHORTEST, LONGEST + 1))) for w in words]
                pairs = zip(words, words[1:], hits, hits[1:], strict=False)
                counts[toxic].update({(f"{a} {b}", max(x, y)) for a, b, x, y in pairs if x or y})
            found = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()), *(pa.array([c[f] for f in found], pa.int64()) for c in counts)],
                ["phrase", "share", "clean", "toxic"])

    return count


def _learn_exceptions(rows: DataFrame, shares: dict[str, float], all_toxic: int, all_clean: int, most: int) -> tuple[str, ...]:
    """Phrases no more toxic than any text, too clean to expect even one like it by chance given the term in it."""
    counts = rows.mapInArrow(frugal(_count_phrases(shares)), "phrase string, share double, clean long, toxic long")
    counts = counts.groupBy("phrase", "share").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    surprise = _information(F.col("toxic"), F.col("clean"), F.col("share"))
    harmless = F.col("toxic") * all_clean <= F.col("clean") * all_toxic
    least = math.log(max(2, counts.count()))
    found = counts.where(harmless & (surprise > least)).orderBy(F.desc(surprise), "phrase").limit(most)
    return tuple(row.phrase for row in found.collect())


def _information(toxic: Column, clean: Column, share: Column) -> Column:
    """How surprising a split is where `share` of all documents should be toxic (log likelihood ratio)."""
    n = toxic + clean

    def part(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / (n * expected))).otherwise(0.0)

    return part(toxic, share) + part(clean, 1 - share)


def _fit(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a slight pull towards zero."""
    x, beta = np.column_stack([np.ones(len(features)), features]), np.zeros(features.shape[1] + 1)
    pull = np.diag([1e-3, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]) + pull, x.T @ (toxic - p) - pull @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, beta))


def _measure(lexicon: Lexicon):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = np.array([_features(automaton, t) for t in batch["text"].to_pylist()]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(found[:, 0]), pa.array(found[:, 1])], ["doc", "weight", "density"])

    return measure


def _measured(docs: DataFrame, lexicon: Lexicon, text: str) -> DataFrame:
    """Columns doc (all columns of `docs`), weight and density."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(f"`{text}`").alias("text"))
    schema = rows.select("doc", F.lit(0.0).alias("weight"), F.lit(0.0).alias("density")).schema
    return rows.mapInArrow(frugal(_measure(lexicon)), schema)


def learn_lexicon(docs: DataFrame, labels: DataFrame, most_documents: int = 20_000, most_terms: int = 5_000,
                  id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Lexicon:
    """Learn terms, weights and the score's coefficients from labelled documents.

    labels: `id` and `toxic` (0 or 1); of several labels for one document the highest counts
    most_documents: labelled documents used; beyond it, those with the smallest hashes of their ids

    most_terms: most terms, and most exception phrases, that are learned

    A term is kept if its split between toxic and clean documents is too uneven to expect even one
    like it among all terms by chance. Two neighbouring words become an exception phrase in the same
    way, if documents with them are clean although a term is among them. Repeated rows count each. Without labels, or with one kind only, no term is learned.
    """
    known = labels.where(F.col(toxic).isNotNull() & F.col(id).isNotNull()).groupBy(F.col(id).alias("id")).agg(F.max(toxic).cast("int").alias("toxic"))
    sample = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(most_documents))
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(sample, "id").select("text", "toxic")
    sizes = dict(rows.groupBy("toxic").count().collect())
    if not (sizes.get(0) and sizes.get(1)):
        return Lexicon({})
    counts = rows.mapInArrow(frugal(_count_terms), "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3")
    tested = counts.withColumn("information", _information(F.col("toxic"), F.col("clean"), F.lit(sizes[1] / (sizes[0] + sizes[1]))))
    tested = tested.where(F.col("toxic") * sizes[0] > F.col("clean") * sizes[1])
    best = tested.orderBy(F.desc("information"), "term").limit(most_terms).collect()
    least, terms, shares = math.log(max(2, tested.count())), {}, {}
    for row in sorted(best, key=lambda r: (-r.information, -len(r.term), r.term)):
        # Of terms that begin one another the most telling stays, and of equals the longest.
        if row.information > least and not any(t.startswith(row.term) or row.term.startswith(t) for t in terms):
            terms[row.term] = math.log((row.toxic + 0.5) / (sizes[1] + 1)) - math.log((row.clean + 0.5) / (sizes[0] + 1))
            shares[row.term] = (row.toxic + 0.5) / (row.toxic + row.clean + 1)
    exceptions = EXCEPTIONS + _learn_exceptions(rows, shares, sizes[1], sizes[0], most_terms) if terms else EXCEPTIONS
    lexicon = Lexicon(terms, exceptions)
    found = _measured(rows, lexicon, "text").select("weight", "density", "doc.toxic").toPandas()
    return Lexicon(terms, exceptions, _fit(found[["weight", "density"]].to_numpy(), found["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Returns doc (all columns of `docs` as a struct) and score, from 0 to 1; null texts count as empty."""
    bias, weight, density = lexicon.coefficients
    margin = bias + weight * F.col("weight") + density * F.col("density")
    return _measured(docs, lexicon, text).select("doc", (1 / (1 + F.exp(-margin))).alias("score"))


def remove_toxic(docs: DataFrame, lexicon: Lexicon, limit: float = 0.5, text: str = "text") -> DataFrame:
    """The documents that score below `limit`, unchanged."""
    return score_toxicity(docs, lexicon, text).where(F.col("score") < limit).select("doc.*")


def held_out(id: str = "doc_id") -> Column:
    """One document in five, by the checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the documents table, learned from the labels table without the held-out fifth."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out()))
    scored = score_toxicity(docs, lexicon).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
