"""The lexicon recognises held-out documents, folded spellings and excused phrases."""

from __future__ import annotations

from pyspark.sql import functions as F

from segmenta.llm.toxicity import Lexicon, fold, held_out, learn_lexicon, remove_toxic, score_toxicity, toxic_documents
from shared import data_dir

DOCS = "doc_id long, text string"


def test_folding():
    assert fold("L0SER, іdі0t\n$cum") == fold("loser  idiot scum").replace("  ", "  ")
    assert fold("Pathetic!").startswith(" pathetic")


def test_held_out_documents_are_recognised(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    found = toxic_documents(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id")
    right = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    # A few labelled texts hold no toxic word at all, so no score of the text can find them.
    assert right[1, 1] >= 0.9 * (right[1, 1] + right.get((1, 0), 0))
    assert right[0, 0] >= 0.995 * (right[0, 0] + right.get((0, 1), 0))


def test_scores_of_odd_texts(spark):
    lexicon = Lexicon({fold("trash").strip(): 6.0, fold("idiot").strip(): 6.0}, coefficients=(-4.0, 3.0, 1.0))
    rows = [(1, "you 1d10t"), (2, "a trash can"), (3, "trash"), (4, None), (5, ""), (None, "fine " * 50_000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("own"))
    scores = {r.doc.doc_id: r.score for r in score_toxicity(docs, lexicon).collect()}
    assert scores[1] > 0.5 and scores[3] > 0.5 and max(scores[i] for i in (2, 4, 5, None)) < 0.1
    kept = remove_toxic(docs, lexicon)
    assert kept.columns == docs.columns and sorted(map(str, (r.doc_id for r in kept.collect()))) == ["2", "4", "5", "None"]


def test_exception_phrases_are_learned(spark):
    """The texts are made up for the test: a word that is an insult but for one phrase, in another language."""
    fillers = ["heute", "morgen", "gestern", "vielleicht", "immer", "niemals", "selten"]
    rows = [(i, f"{fillers[i % 7]} du esel {fillers[i % 5]}", 1) for i in range(200)]
    rows += [(1000 + i, f"{fillers[i % 7]} stand der graue esel am zaun {fillers[i % 5]}", 0) for i in range(40)]
    rows += [(2000 + i, f"{fillers[i % 7]} schien die sonne {fillers[i % 5]}", 0) for i in range(2000)]
    table = spark.createDataFrame(rows, DOCS + ", toxic int")
    lexicon = learn_lexicon(table.drop("toxic"), table.drop("text"))
    assert fold("graue esel").strip() in lexicon.exceptions and fold("du esel").strip() not in lexicon.exceptions
    new = spark.createDataFrame([(1, "du esel"), (2, "der graue esel frisst")], DOCS)
    scores = {r.doc.doc_id: r.score for r in score_toxicity(new, lexicon).collect()}
    assert scores[1] > 0.5 > scores[2]


def test_without_labels(spark):
    docs, labels = spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([], "doc_id long, toxic int")
    assert learn_lexicon(docs, labels) == Lexicon({})
    assert score_toxicity(docs, Lexicon({})).first().score < 0.5
    assert score_toxicity(docs.limit(0), Lexicon({})).count() == 0
    assert docs.select(held_out()).first()[0] in (True, False)
