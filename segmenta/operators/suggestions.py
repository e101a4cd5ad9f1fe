"""Dictionary segments for misspelt search words."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.functions.text import any_of, contains_literal


def substring_distance(word: str, text: str) -> int:
    """The fewest characters to insert, delete or replace so that ``word`` becomes some part of ``text``."""
    costs = [0] * (len(text) + 1)
    for row, letter in enumerate(word, 1):
        above, costs = costs, [row]
        for at, other in enumerate(text, 1):
            costs.append(min(above[at] + 1, costs[-1] + 1, above[at - 1] + (letter != other)))
    return min(costs)


def _distance(word: str) -> Column:
    @F.pandas_udf("int")
    def distance(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: substring_distance(word, text), na_action="ignore").astype("Int32")

    return distance


def suggest_segments(dictionary: DataFrame, words: list[str], limit: int = 1) -> DataFrame:
    """``(word, new_code, distance)`` for codes whose description or segment nearly contains a word.

    With ``limit`` errors in a word cut into ``limit + 1`` pieces, one piece is free of errors. Spark
    looks for the pieces first, so distances are worked out for the few entries that hold one.
    """
    if not words or limit < 0:
        raise ValueError("needs a word, and a limit of 0 or more")
    found = []
    for word in dict.fromkeys(words):
        cuts = [len(word) * i // (limit + 1) for i in range(limit + 2)]
        pieces = {word[a:b] for a, b in zip(cuts, cuts[1:], strict=False)}
        near = dictionary.where(any_of([contains_literal(c, p) for c in ("description", "segment") for p in pieces]))
        distance = _distance(word)
        found.append(near.select(F.lit(word).alias("word"), "new_code", F.least(distance("description"), distance("segment")).alias("distance")))
    rows = reduce(DataFrame.unionByName, found).where(F.col("distance") <= limit)
    return rows.groupBy("word", "new_code").agg(F.min("distance").alias("distance"))
