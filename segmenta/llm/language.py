"""Language of web pages by Bayesian evidence fusion.

Four kinds of evidence are combined for each page: the likelihood of its visible text under letter
statistics of each language, the language its markup declares, the suffix of its address, and what
language other pages of the same host are in. The last is a prior smoothed along a hierarchy: the
host leans on its domain, the domain on its suffix, the suffix on all pages. How far a declaration
can be trusted is learned too, from pages whose text is clear.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.codes import texts
from segmenta.llm.scratch import saved

#: Buckets of hashed three-byte sequences.
BUCKETS = 1 << 15
HIDDEN = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
DECLARED = re.compile(r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})")
#: Strength of each level's prior, in pages.
WEIGHT = 5.0


def _threes(data: np.ndarray) -> np.ndarray:
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    return (((low[:-2] << 16) | (low[1:-1] << 8) | low[2:]) * np.uint32(2654435761)) >> np.uint32(17)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["lang"], lang))
            for part in texts(rows["text"]):
                if len(part.data) > 2:
                    counts[lang] = counts.get(lang, 0) + np.bincount(_threes(part.data), minlength=BUCKETS)
    for lang, own in counts.items():
        seen = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(own[seen])], ["lang", "bucket", "count"])


def language_model(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages, and the log likelihood of each hashed letter sequence in each of them.

    Learned from all rows with a text and a language. Its size depends on the number of languages only.
    """
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    found = rows.mapInArrow(_count, "lang string, bucket long, count long").groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toPandas()
    langs = sorted(found["lang"].unique())
    counts = np.full((len(langs), BUCKETS), 0.5)
    np.add.at(counts, ([langs.index(x) for x in found["lang"]], found["bucket"].to_numpy(np.int64)), found["count"].to_numpy(float))
    return langs, np.log(counts / counts.sum(1, keepdims=True))


def visible_text(page: str) -> str:
    """A page's text without tags, scripts, styles and comments."""
    return markup.unescape(HIDDEN.sub(" ", page))


def _read(langs: list[str], model: np.ndarray):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            declared, likely = [], []
            for page in batch["html"].to_pylist():
                found = DECLARED.search(page or "")
                declared.append(found[1].lower() if found else None)
                data = np.frombuffer(visible_text(page or "").encode("utf-8", "replace"), np.uint8)
                # Neighbouring sequences overlap, so n of them are worth about sqrt(n) independent ones.
                threes = _threes(data) if len(data) > 2 else np.zeros(0, np.int64)
                score = model[:, threes].sum(1) / np.sqrt(max(1, len(threes)))
                likely.append(score - score.max())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(declared, pa.string()), pa.array(likely, pa.list_(pa.float64()))], ["id", "url", "declared", "likely"])

    return read


def _shares(counts: str, prior: Column) -> Column:
    """Counts by language, smoothed with the shares one level up."""
    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    return F.zip_with(counts, prior, lambda n, p: (n + WEIGHT * p) / (F.lit(WEIGHT) + total))


def page_languages(pages: DataFrame, model: tuple[list[str], np.ndarray], id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The most likely language of each page.

    Returns id, lang, probability, text_lang (by the text alone) and declared. Pages without text
    are judged by their other evidence; without any, the most common language is the best guess.
    """
    langs, table = model
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    kind = dict(pages.dtypes)[id]
    read = saved(rows.mapInArrow(_read(langs, table), f"id {kind}, url string, declared string, likely array<double>"), "languages")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))
    best = F.array_position("likely", F.array_max("likely")).cast("int")
    rows = read.withColumns({"host": host, "best": best, "domain": F.substring_index(host, ".", -2), "suffix": F.substring_index(host, ".", -1)})
    clear = F.size(F.filter("likely", lambda x: x > -2)) == 1
    votes = [F.sum(F.when(clear & (F.col("best") == i + 1), 1.0).otherwise(0.0)) for i in range(len(langs))]

    def counted(name: str, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.array(*votes).alias(name))

    flat = F.array(*[F.lit(1 / len(langs))] * len(langs))
    overall = counted("n").select(_shares("n", flat).alias("all")).first()[0]
    everywhere = F.array(*map(F.lit, overall))
    suffixes = counted("n", "suffix").select("suffix", _shares("n", everywhere).alias("of_suffix"))
    domains = counted("n", "domain", "suffix").join(suffixes, "suffix").select("domain", _shares("n", F.col("of_suffix")).alias("of_domain"))
    hosts = counted("n", "host", "domain").join(domains, "domain").select("host", _shares("n", F.col("of_domain")).alias("prior"))
    # P(declared | language): votes of the declaration, smoothed, over all votes for the language.
    declared = counted("n", "declared").where("declared is not null").select("declared", F.transform("n", lambda n: n + 0.5).alias("said"))
    joined = rows.join(hosts, "host").join(declared, "declared", "left")
    said = F.coalesce("said", F.array(*[F.lit(1.0)] * len(langs)))
    scores = F.zip_with(F.zip_with("likely", "prior", lambda a, p: a + F.log(p)), F.zip_with(said, everywhere, lambda n, p: F.log(n / p)), lambda a, b: a + b)
    top = joined.withColumn("scores", scores).withColumn("top", F.array_max("scores"))
    names = F.array(*map(F.lit, langs))
    total = F.aggregate(F.zip_with("scores", F.array_repeat("top", len(langs)), lambda s, t: F.exp(s - t)), F.lit(0.0), lambda s, x: s + x)
    return top.select(F.col("id").alias(id), F.element_at(names, F.array_position("scores", F.col("top")).cast("int")).alias("lang"),
                      (1 / total).alias("probability"), F.element_at(names, F.col("best")).alias("text_lang"), "declared")


def identified_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of the pages table; letter statistics come from the documents table."""
    return page_languages(spark.read.parquet(f"{source_dir}/pages.parquet"), language_model(spark.read.parquet(f"{source_dir}/documents.parquet")))
