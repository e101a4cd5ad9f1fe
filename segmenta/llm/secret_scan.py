"""Secret scan: a random forest sorts real credentials from look-alikes.

Candidates are long unbroken strings that hold a digit and, whatever they look like, values
assigned to a credential word and passwords in addresses. Features describe their length and
characters, how usual their letter sequences are in the corpus, how much of them its common
fragments cover, whether they are part of a path, and the words next to them. The forest learns
from labelled findings; where there are none yet, findings whose form settles the matter (a key
prefix, letters and digits assigned to a password, a placeholder, a plain number) label themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.codes import texts
from segmenta.llm.scratch import frugal, small_batches

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}")
#: Words before a candidate that name a credential, and words that name a harmless reference.
CREDENTIAL = re.compile(r"(?i)(passw(or)?d|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential|bearer|private[_-]?key)")
REFERENCE = re.compile(r"(?i)(commit|sha-?\d*|md5|checksum|digest|uuid|guid|isbn|order|invoice|card|phone|tel|id)\b")
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
#: An assignment, what stands before one to a credential (`db_password`, `"token"`, `secret: str`), and its value.
OPERATOR = re.compile(r"[=:]+>?[ \t]*")
NAMED = re.compile(CREDENTIAL.pattern + r"[\w-]*[\\\"'\])]*([ \t]*:[ \t]*[\w.\[\]]+)?[ \t]*$")
QUOTED = re.compile(r"(\"{3}|'{3}|[\"'`])((?:\\.|(?!\1)[^\\\n])+)\1")
#: Without quotes a value ends at white space, at a quote around the whole, or where the next setting begins.
BARE = re.compile(r"(?!([\"'`])\1)[\\\"'`]*([^\s，。、；）]+?)(?=[\s，。、；）]|$|\\?[\"'`][,;:)\]}>]|[,;&][\w.-]{1,40}=)")
CLOSING = "\\\"'`,;.)]}>"
#: The password in `scheme://user:password@host`, also one with a slash that should have been escaped.
ADDRESS = re.compile(r"://[^\s/:@\"<>]*:([^\s/?#\"<>]+|(?!\d+[/?#])[^\s\"<>]{1,200}?)@")
#: Values that stand for a credential or refer to one: types, blanks, variables, calls.
PLACEHOLDER = re.compile(r"(?i)none|null|nil|undefined|true|false|str(ing)?|bytes|text|(.)\2*|<.*|\$(\w+|[{(].*)|\{.*|%s|%\(.*|your[ _-].*|[a-z_][\w.]*[(\[].*|(self|os|process|config|settings|args|env)\..*")
#: Key formats of large providers: AWS, GitHub, Slack, Google, Stripe.
KEY = re.compile(r"(AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abpr]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]{16,}")
FEATURES = ("length", "digits", "capitals", "distinct", "transitions", "coverage", "path", "assigned", "credential", "reference")
AROUND = 40
#: Letters a-z, digits and everything else, in which letter sequences are counted.
KINDS = 28
KIND = np.zeros(256, np.int32)
KIND[48:58] = 27
KIND[65:91] = KIND[97:123] = np.arange(1, 27)
FINDINGS = "row long, id long, start int, length int, own int, features array<double>"


def _threes(data: np.ndarray) -> np.ndarray:
    kinds = KIND[data]
    return (kinds[:-2] * KINDS + kinds[1:-1]) * KINDS + kinds[2:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(KINDS**3, np.int64)
    for batch in batches:
        for part in texts(batch["text"]):
            if len(part.data) > 2:
                counts += np.bincount(_threes(part.data), minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["three", "count"])


def letter_sequences(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each sequence of three letters occurs in the documents; its size is fixed by the alphabet."""
    small_batches(docs.sparkSession)
    counts = docs.select(F.col(text).alias("text")).mapInArrow(frugal(_count), "three long, count long")
    found = counts.groupBy("three").agg(F.sum("count").alias("count")).toPandas()
    table = np.zeros(KINDS**3)
    table[found["three"].to_numpy(np.int64)] = found["count"].to_numpy()
    return table


def _places(text: str) -> list[tuple[int, int, bool]]:
    """Start and end of each candidate, and whether it is given as a credential; those that overlap are one."""
    found, end = [(*match.span(), False) for match in CANDIDATE.finditer(text)], 0
    found += [(*match.span(1), True) for match in ADDRESS.finditer(text)]
    for sign in OPERATOR.finditer(text):
        if sign.start() >= end and NAMED.search(text, max(0, sign.start() - 2 * AROUND), sign.start()):
            if value := QUOTED.match(text, sign.end()) or BARE.match(text, sign.end()):
                start, end = value.span(2)
                if value.re is BARE:
                    end = start + len(value[2].rstrip(CLOSING) or value[2])
                found.append((start, end, True))
    places = []
    for start, end, given in sorted(found):
        if places and start < places[-1][1]:
            first, last, before = places.pop()
            start, end, given = first, max(last, end), before or given
        places.append((start, end, given))
    return places


def _finding(text: str, start: int, end: int, given: bool, usual: np.ndarray, common: np.ndarray) -> tuple[int | None, list[float]]:
    """What the finding's own form says (1 secret, 0 harmless, None open), and its features."""
    found, before, after = text[start:end], text[max(0, start - AROUND) : start], text[end : end + 1]
    last = " ".join(before.split()[-3:]) + before[len(before.rstrip()) :]
    assigned, credential = given or bool(ASSIGNED.search(before)), given or bool(CREDENTIAL.search(last))
    reference = bool(REFERENCE.search(last))
    path = "/" in found or before[-1:] in ("/", ".") or after in ("/", ".") and text[end + 1 : end + 2].isalnum()
    threes = _threes(np.frombuffer(found.encode(errors="replace").center(3), np.uint8))
    digits = sum(c.isdigit() for c in found) / len(found)
    features = [len(found), digits, sum(c.isupper() for c in found) / len(found), len(set(found)) / len(found),
                float(usual[threes].mean()), float(common[threes].mean()), float(path), float(assigned), float(credential), float(reference)]
    if KEY.fullmatch(found):
        return 1, features
    if assigned and credential:
        if before[-1:] not in ("'", '"') and PLACEHOLDER.fullmatch(found) or digits == 1 and re.search(r"(?i)tokens\W*$", before):
            return 0, features
        return 1 if CANDIDATE.fullmatch(found) or digits and any(c.isalpha() for c in found) else None, features
    return 0 if digits == 1 or reference and not credential else None, features


def _find(sequences: np.ndarray):
    pairs = sequences.reshape(-1, KINDS).sum(1).repeat(KINDS)
    usual, common = np.log((sequences + 1) / (pairs + KINDS)), sequences > 1e-5 * sequences.sum()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, doc, text in zip(*(batch[c].to_pylist() for c in ("row", "id", "text")), strict=True):
                for start, end, given in _places(text or ""):
                    rows.append((row, doc, start, end - start, *_finding(text, start, end, given, usual, common)))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.float64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["row", "id", "start", "length", "own", "features"])

    return find


def find_candidates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every candidate: row (a hash of the document), id, start and length in characters, own, features."""
    rows = docs.select(F.xxhash64(id, text).alias("row"), F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(frugal(_find(letter_sequences(docs, text))), FINDINGS)


def train_forest(findings: DataFrame, label: str = "label", most_findings: int = 20_000, trees: int = 40) -> RandomForestClassificationModel | None:
    """A forest from labelled findings (`features` and a 0 or 1 in `label`; others are ignored).

    Learns from at most `most_findings` rows, those with the smallest hashes. Returns None unless
    both labels occur, since there is nothing to tell apart then.
    """
    known = findings.where(F.col(label).isin(0, 1)).select("features", F.col(label).cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("features"), "label").limit(most_findings)
    rows = sample.select(array_to_vector("features").alias("features"), "label").cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return RandomForestClassifier(numTrees=trees, maxDepth=8, minInstancesPerNode=2, seed=6).fit(rows)
    finally:
        rows.unpersist()


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, limit: float = 0.5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """All candidates with the forest's verdict.

    labelled: findings with `features` and `label`; by default the candidates that label themselves

    Returns row, id, start, length, probability and is_secret. Null and empty texts have no
    candidates. If only one label occurs, candidates keep their own label, and open ones count as secrets.
    """
    found = find_candidates(docs, id, text)
    forest = train_forest(found.withColumn("label", F.col("own")) if labelled is None else labelled)
    if forest is None:
        judged = found.withColumn("probability", F.coalesce(F.col("own").cast("double"), F.lit(1.0)))
    else:
        scored = forest.transform(found.withColumn("features", array_to_vector("features")))
        judged = scored.withColumn("probability", vector_to_array("probability")[1])
    return judged.select("row", "id", "start", "length", "probability", (F.col("probability") >= limit).alias("is_secret"))


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None, mask: str = "[secret]", id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, all rows and columns kept, with `mask` in place of each secret."""
    secrets = scan_secrets(docs, labelled, id=id, text=text).where("is_secret")
    places = secrets.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("places"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64(id, text).alias("row"), F.col(text).alias("text"))
    joined = rows.join(places, "row", "left")
    # From each secret's end to the next one's start, with the mask between.
    step = F.aggregate(
        "places", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda s, p: F.struct(F.concat(s["done"], F.substring(F.col("text"), s["at"] + 1, p["start"] - s["at"]), F.lit(mask)).alias("done"),
                              (p["start"] + p["length"]).alias("at")))
    clean = F.when(F.col("places").isNull(), F.col("text")).otherwise(F.concat(step["done"], F.substring(F.col("text"), step["at"] + 1, F.length("text"))))
    return joined.select("doc", clean.alias("text")).select(*[F.col("text").alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates in the documents table and whether they are secrets."""
    found = scan_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "start", "length", "probability", "is_secret")
