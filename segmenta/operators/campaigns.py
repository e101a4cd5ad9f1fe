"""Planning and judging campaigns: buyer scores, audience results, open carts and reach.

Everything is reduced per device, per day or per segment before it is shuffled or compared, so a
device, audience or segment that holds a large share of the rows costs no more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.functions.days import check_day, day_col, shift
from segmenta.functions.joins import sized_broadcast
from segmenta.functions.prices import price_value
from segmenta.operators.profiles import explode_profiles
from segmenta.operators.purchases import PURCHASE, SENTINEL_DEVICE, distinct_events, valid_purchases
from segmenta.operators.rules import search_segments

VIEW, CART = "view_item", "add_to_cart"
SCORES = 5


# ---- recency, frequency, spending -------------------------------------------------------

def _cut_points(df: DataFrame, column: str, rows: int) -> list:
    """The values that end the first, second, ... of ``SCORES`` equal shares in ascending order.

    Exact without a global sort in one task: distinct values are counted, dealt by range and
    summed within each range; only the sums of the ranges meet in one place.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = (counts.repartitionByRange("value")
              .select("value", "n", F.spark_partition_id().alias("part")).checkpoint())
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    offsets = ranged.groupBy("part").agg(F.sum("n").alias("n")).select("part", before.alias("before"))
    running = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    upto = ranged.withColumn("running", running).join(offsets, "part").select(
        "value", (F.col("before") + F.col("running")).alias("upto"), "n")
    places = [-(-share * rows // SCORES) for share in range(1, SCORES)]
    holds = [F.when((F.col("upto") >= p) & (F.col("upto") - F.col("n") < p), F.lit(i))
             for i, p in enumerate(places)]
    found = upto.select("value", F.explode(F.array_compact(F.array(*holds))).alias("place")).collect()
    return [r.value for r in sorted(found, key=lambda r: r.place)]


def _score(column: str, cuts: list) -> Column:
    return reduce(lambda a, b: a + b, [(F.col(column) > F.lit(c)).cast("int") for c in cuts], F.lit(1))


def rfm_scores(events: DataFrame, day: str) -> DataFrame:
    """Recency, frequency and spending of every buyer up to ``day``, each scored from 1 to 5.

    A score is 1 plus the whole part of 5 * worse / buyers, where worse counts the buyers with a
    strictly worse value; equal values get equal scores. Prices that are no numbers add 0.
    """
    rows = distinct_events(valid_purchases(events.where(F.col("day") <= check_day(day))))
    buyers = rows.groupBy(F.col("deviceid").alias("scode")).agg(
        F.datediff(day_col(F.lit(day)), day_col(F.max("day"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(price_value("price")), F.lit(0.0)).alias("monetary"))
    buyers = buyers.withColumn("freshness", -F.col("recency_days")).checkpoint()
    total = buyers.count()
    scores = {name: _score(column, _cut_points(buyers, column, total)) for name, column in
              [("r_score", "freshness"), ("f_score", "frequency"), ("m_score", "monetary")]}
    return buyers.withColumns(scores).drop("freshness")


# ---- what audiences do --------------------------------------------------------------------

def audience_conversion(members: DataFrame, events: DataFrame, day: str, days: int = 7) -> DataFrame:
    """Views, carts, purchases, revenue and lift of each audience from ``day`` on, for ``days`` days.

    Lift compares an audience's share of buyers with that of all members together; it is NULL when
    nobody bought. Audiences without events stay, with zeros.
    """
    week = events.where((F.col("day") >= check_day(day)) & (F.col("day") <= shift(day, days - 1))
                        & (F.col("deviceid") != SENTINEL_DEVICE)
                        & F.col("platform").isNotNull() & (F.col("platform") != "null")
                        & F.col("event_name").isin(VIEW, CART, PURCHASE))
    bought = F.col("event_name") == PURCHASE
    devices = distinct_events(week).groupBy(F.col("deviceid").alias("scode")).agg(
        F.max((F.col("event_name") == VIEW).cast("long")).alias("viewers"),
        F.max((F.col("event_name") == CART).cast("long")).alias("carters"),
        F.max(bought.cast("long")).alias("buyers"), F.sum(bought.cast("long")).alias("purchases"),
        F.sum(F.when(bought, price_value("price"))).alias("revenue"))
    held = (members.where(F.col("scode").isNotNull()).groupBy("scode")
            .agg(F.collect_set("custom_segment").alias("audiences")))
    # Every member also counts once under NULL, which gives the totals in the same pass.
    audiences = F.concat("audiences", F.array(F.lit(None).cast("string")))
    counted = ["viewers", "carters", "buyers", "purchases"]
    found = (held.join(devices, "scode", "left")
             .select(F.explode(audiences).alias("custom_segment"), *counted, "revenue")
             .groupBy("custom_segment")
             .agg(F.count(F.lit(1)).alias("devices"),
                  *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted],
                  F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
             .withColumn("conversion", F.col("buyers") / F.col("devices")).checkpoint())
    everyone = found.where(F.col("custom_segment").isNull()).select("conversion").first()
    overall = everyone.conversion if everyone and everyone.conversion else None
    return (found.where(F.col("custom_segment").isNotNull())
            .withColumn("lift", F.col("conversion") / F.lit(overall).cast("double")))


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Carts that no purchase of the same device followed within 24 hours.

    Carts younger than 24 hours, measured from the newest event, are still open and absent.
    Purchases are reduced to the first and last of each device and date: within 24 hours of a cart
    lie the rest of its own date and the start of the next one, so no time range is joined.
    """
    day = F.expr("INTERVAL 24 HOURS")
    newest = events.agg(F.max("event_time")).scalar()
    carts = (distinct_events(events.where((F.col("event_name") == CART)
                                          & (F.col("deviceid") != SENTINEL_DEVICE)
                                          & F.col("platform").isNotNull() & (F.col("platform") != "null"))
                             .select("event_id", "day", "deviceid", "event_time"))
             .where(F.col("event_time") + day <= newest)
             .select("event_id", F.col("deviceid").alias("scode"), F.col("event_time").alias("cart_time"),
                     F.to_date("event_time").alias("date")))
    bought = (events.where(F.col("event_name") == PURCHASE)
              .groupBy(F.col("deviceid").alias("scode"), F.to_date("event_time").alias("date"))
              .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last")))
    same = bought.select("scode", "date", "last")
    following = bought.select("scode", F.date_sub("date", 1).alias("date"), "first")
    later_that_day = F.coalesce(F.col("last") >= F.col("cart_time"), F.lit(False))
    next_day = F.coalesce(F.col("first") <= F.col("cart_time") + day, F.lit(False))
    return (carts.join(same, ["scode", "date"], "left").join(following, ["scode", "date"], "left")
            .where(~later_that_day & ~next_day)
            .select("event_id", "scode", "cart_time"))


# ---- reach --------------------------------------------------------------------------------

def reach_plan(profiles: DataFrame, most: int = 20) -> DataFrame:
    """Up to ``most`` segments, each reaching the most profiles that those before it miss.

    Ties go to the smaller code. Profiles with equal segment lists are counted once and go on as
    one row. Each position is one counting pass over what is left of these; only the chosen segment
    comes back.
    """
    left = profiles.groupBy("segment_list").agg(F.count(F.lit(1)).alias("devices")).checkpoint()
    plan, total = [], 0
    for position in range(1, most + 1):
        best = (left.select("devices", F.explode(F.array_distinct("segment_list")).alias("segment"))
                .groupBy("segment").agg(F.sum("devices").alias("devices"))
                .orderBy(F.col("devices").desc(), "segment").first())
        if best is None:
            break
        total += best.devices
        plan.append((position, best.segment, best.devices, total))
        left = left.where(~F.array_contains("segment_list", best.segment))
    return profiles.sparkSession.createDataFrame(
        plan, "position int, segment string, new_devices bigint, total_devices bigint")


def preview_list_rule(profiles: DataFrame, dictionary: DataFrame, words: list[str], way: str = "or",
                      sign: str | None = None) -> DataFrame:
    """Codes and devices that a keyword rule (word NULL) and each of its words would reach.

    The rule needs all its codes when ``sign`` (default: ``way``) is ``and``, else any; a single
    word needs any of its codes. All are counted in one pass over the profiles. Nothing is stored.
    """
    asked = [(None, words, way, (sign or way) == "and")]
    asked += [(word, [word], "or", False) for word in dict.fromkeys(words)]
    found = reduce(lambda a, b: a.unionByName(b), [
        search_segments(dictionary, these, how).select(
            F.lit(i).alias("rule"), F.lit(word).cast("string").alias("word"),
            F.size("segment_list").cast("long").alias("codes"), F.lit(every).alias("every"), "segment_list")
        for i, (word, these, how, every) in enumerate(asked)]).checkpoint()
    needed = F.when(F.col("every"), F.col("codes")).otherwise(F.lit(1)).alias("needed")
    codes = found.select("rule", needed, F.explode("segment_list").alias("segment"))
    reached = (explode_profiles(profiles).join(sized_broadcast(codes), "segment")
               .groupBy("scode", "scode_type", "rule", "needed").agg(F.count(F.lit(1)).alias("held"))
               .where(F.col("held") >= F.col("needed")).groupBy("rule")
               .agg(F.count(F.lit(1)).alias("devices"),
                    F.count_if(F.col("scode_type") == "idfa").alias("idfa_devices"),
                    F.count_if(F.col("scode_type") == "adid").alias("adid_devices")))
    return (found.select("rule", "word", "codes").join(reached, "rule", "left").drop("rule")
            .fillna(0, ["devices", "idfa_devices", "adid_devices"]))


# ---- inputs -------------------------------------------------------------------------------

def check_snapshots(tables: dict[str, tuple[DataFrame, str]], day: str, share: float = 0.5) -> DataFrame:
    """Each source's days up to ``day`` with their devices, and whether the day looks complete.

    A day with fewer than ``share`` of the most devices of any earlier day is still being written.
    ``tables`` maps a source name to ``(frame, id column)``.
    """
    counted = reduce(lambda a, b: a.unionByName(b), [
        df.where(F.col("day") <= check_day(day)).groupBy("day").agg(F.count_distinct(column).alias("devices"))
        .select(F.lit(name).alias("source"), "day", "devices") for name, (df, column) in tables.items()])
    earlier = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    complete = F.coalesce(F.col("devices") >= share * F.col("largest_before"), F.lit(True))
    return (counted.withColumn("largest_before", F.max("devices").over(earlier))
            .withColumn("complete", complete))
