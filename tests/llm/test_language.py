"""Languages of pages: accuracy on the test pages, and each kind of evidence on made-up ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from segmenta.llm.language import identified_pages, language_model, page_languages, visible_text
from shared import data_dir

PAGES = "page_id long, url string, html string"
WORDS = {"xx": "alba serra monta rivo canta luna ", "yy": "krig thorp skjold brunn vikt hjelm "}


def test_accuracy_against_the_language_in_the_address(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.1')}/pages.parquet")
    truth = pages.select("page_id", F.regexp_extract("url", r"^\w+://[^/]+/(\w\w)/", 1).alias("truth"))
    found = identified_pages(spark, data_dir("sf0.1")).join(truth, "page_id").where("truth != ''")
    shares = found.agg(F.avg((F.col("lang") == F.col("truth")).cast("int")), F.avg((F.col("text_lang") == F.col("truth")).cast("int"))).first()
    assert shares[0] >= 0.99 and shares[1] >= 0.95


def test_evidence_on_made_up_pages(spark):
    model = language_model(spark.createDataFrame([(w * 40, lang) for lang, w in WORDS.items()] + [(None, "xx"), ("?", None)], "text string, lang string"))
    page = "<html lang={}><script>krig thorp skjold</script><p>{}</p>"
    rows = [(i, "http://a.one/1", page.format("xx", WORDS["xx"] * 9)) for i in range(20)]
    rows += [(i + 100, "http://b.two/1", page.format("yy", WORDS["yy"] * 9)) for i in range(20)]
    rows += [(200, "http://a.one/2", page.format("yy", WORDS["xx"] * 9)),  # declared wrongly
             (201, "http://b.two/3", ""), (202, "http://new.b.two", None), (203, None, page.format("yy", "")), (None, None, None)]
    found = {r.page_id: r.lang for r in page_languages(spark.createDataFrame(rows, PAGES), model).collect()}
    assert len(found) == len(rows) and all(found[i] == "xx" and found[i + 100] == "yy" for i in range(20))
    assert [found[i] for i in (200, 201, 202, 203)] == ["xx", "yy", "yy", "yy"]
    assert page_languages(spark.createDataFrame([], PAGES), model).count() == 0


def test_visible_text():
    assert visible_text("<p>a&amp;b</p><!-- x --><style>p{}</style>c").split() == ["a&b", "c"]
