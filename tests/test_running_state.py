"""Counts kept in stream state, shared scans of stored queries, and days found without reading data."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from segmenta.operators import modeling, rules
from segmenta.operators.shared_scans import as_filter, scan_together
from segmenta.sources import SourceTables
from segmenta.sources.catalog_store import catalog_sources
from segmenta.sources.schemas import INPUTS, RETARGETING_EVENTS
from segmenta.streaming.buyers import BuyerCounts
from shared import data_dir


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def _expected(events):
    """Distinct valid purchases per day and device."""
    price = F.col("price").try_cast("double")
    high = (price > 10_000_000) & (price < 90_000_000)
    return (events.where("event_name = 'purchase' and deviceid != '-' and platform != 'null'")
            .groupBy("day", F.col("deviceid").alias("scode"))
            .agg(F.count_distinct("event_id").alias("purchases"), F.count_distinct(F.when(high, F.col("event_id"))).alias("high_value"),
                 F.max(F.when(high, price)).alias("max_price")))


def test_buyer_counts_read_new_events_only(spark, tmp_path):
    source = SourceTables(spark, data_dir("sf0.001")).retargeting_events
    incoming, root = tmp_path / "incoming", str(tmp_path / "buyers")
    assert BuyerCounts(spark, root).rows().count() == 0
    source.where("day <= '20240310'").repartition(3).write.parquet(str(incoming / "part1"))
    first = BuyerCounts(spark, root).receive(str(incoming / "*"), max_files_per_trigger=2)
    assert sum(p.numInputRows for p in first.recentProgress) == source.where("day <= '20240310'").count()
    # The rest, and a day that was delivered before. The first files are gone by now: nothing reads them again.
    later = source.where("day > '20240310'").unionByName(source.where("day = '20240305'"))
    later.repartition(2).write.parquet(str(tmp_path / "second" / "part2"))
    counts = BuyerCounts(spark, root)
    more = counts.receive(str(tmp_path / "second" / "*"))
    assert sum(p.numInputRows for p in more.recentProgress) == later.count()
    assert _rows(counts.rows()) == _rows(_expected(source))
    counts.receive(str(tmp_path / "second" / "*"))
    assert _rows(counts.rows()) == _rows(_expected(source))


def test_buyer_counts_of_a_batch_stopped_before_its_commit(spark, tmp_path):
    source = SourceTables(spark, data_dir("sf0.001")).retargeting_events
    source.repartition(2).write.parquet(str(tmp_path / "incoming"))
    counts = BuyerCounts(spark, str(tmp_path / "buyers"))
    counts.receive(str(tmp_path / "incoming"))
    for name in ("commits/0", "commits/.0.crc"):
        (tmp_path / "buyers" / "_checkpoint" / name).unlink(missing_ok=True)
    counts.receive(str(tmp_path / "incoming"))
    assert _rows(counts.rows()) == _rows(_expected(source))
    assert all(r.repeat_count >= 3 for r in counts.repeat_buyers().collect())


def test_only_plain_filters_share_a_scan():
    assert as_filter("select distinct deviceid as scode\nfrom T where a = 'group by' and b") == ("t", "deviceid", "a = 'group by' and b")
    assert as_filter("select scode from t where a in (1, 2)") == ("t", "scode", "a in (1, 2)")
    for query in ("select max(a) as scode from t where b", "select scode from t where a group by scode", "select scode from t",
                  "select scode from t where a in (select b from u)", "select scode from t x where x.a", "select scode from t where a -- b",
                  "select scode, b from t where a", "select scode from t where a limit 3", "select scode from t join u where a"):
        assert as_filter(query) is None, query


def test_stored_filters_give_the_same_members_with_one_scan(spark):
    sources = SourceTables(spark, data_dir("sf0.01"))
    day = "day = '20240313'"
    queries = [(f"v{i}", f"select deviceid as scode from retargeting_events where {day} and {condition}") for i, condition in enumerate([
        "event_name = 'purchase'", "cast(price as double) > 20000000", "(platform is null or platform = 'ios')", "deviceid != '-' and price = 'N/A'",
        "event_name = 'no such event'", "not (event_name = 'purchase')"])]
    queries += [("v0", f"select distinct platform as scode from retargeting_events where {day} and event_name = 'purchase'"),
                ("g", f"select deviceid as scode from retargeting_events where {day} group by deviceid having count(*) > 2")]
    session = rules.rule_session(spark, sources)
    frames, alone = scan_together(session, queries)
    assert [code for code, _ in alone] == ["g"] and len(frames) == 1
    plan = frames[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "EqualTo(day,20240313)" in plan
    alone_rows = {(r.scode, code) for code, query in queries[:-1] for r in session.sql(query).collect()}
    assert {tuple(r) for r in frames[0].collect()} == alone_rows and alone_rows
    # A faulty query takes the others with it to run by themselves.
    frames, alone = scan_together(session, [*queries[:2], ("bad", "select scode from retargeting_events where nothing = 1")])
    assert not frames and len(alone) == 3


def test_days_come_from_partition_lists(spark, tmp_path):
    rows = [(i, "d", "ios", "purchase", "1", None, day) for i, day in enumerate(["20240301", "20240303", "20240305"])]
    events = spark.createDataFrame(rows, RETARGETING_EVENTS)
    folder = tmp_path / "retargeting_events"
    events.write.partitionBy("day").parquet(str(folder))
    (folder / "day=20240304").mkdir()
    for file in folder.glob("day=*/*.parquet"):
        file.write_bytes(b"made up for the test: no reader could open this")
    sources = SourceTables(spark, str(tmp_path))
    assert sources.newest_days(["retargeting_events"], "20240304") == {"retargeting_events": "20240303"}
    assert sources.newest_days(["retargeting_events"], "20240229") == {"retargeting_events": None}
    given = sources.with_table("retargeting_events", events)
    assert given.days("retargeting_events") is None
    assert given.newest_days(["retargeting_events"], "20240304") == {"retargeting_events": "20240303"}
    spark.sql("CREATE DATABASE IF NOT EXISTS listed_days")
    events.write.mode("overwrite").partitionBy("day").saveAsTable("listed_days.events")
    others = {name: spark.createDataFrame([], schema) for name, schema in INPUTS.items() if name != "retargeting_events"}
    bound = catalog_sources(spark, {"retargeting_events": "listed_days.events"}, others)
    assert bound.days("retargeting_events") == ["20240301", "20240303", "20240305"]
    assert bound.days("persona_count") is None


def test_expansion_is_exact_where_scores_are_equal(spark):
    members = spark.createDataFrame([(f"m{i}", "a") for i in range(10)], "scode string, custom_segment string")
    rows = [(f"m{i}", "adid", ["1"]) for i in range(10)] + [(f"n{i}", "adid", ["1", "2"] if i < 3 else ["1"] if i < 500 else ["2"]) for i in range(900)]
    profiles = spark.createDataFrame(rows, "scode string, scode_type string, segment_list array<string>")
    for expansion, expected in ((0.5, 5), (2.5, 25), (0, 0), (100, 500)):
        found = modeling.lookalike_audience(profiles, members, "a", expansion).where("origin = 'lookalike'")
        assert found.count() == found.distinct().count() == expected
