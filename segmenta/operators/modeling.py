"""Audience expansion and segment prediction from profiles and activity.

``lookalike_audience`` scores every profiled device by how strongly its segments
are over-represented among an audience's members (smoothed log lift) and keeps
the best-scoring non-members, exactly ``expansion`` times the audience size where
there are as many.

``predict_target_segments`` learns, from devices that have stored target
predictions, how often a device holding a persona code is predicted that code
(a carry rate), how often a device active in a category or brand is predicted
each target (a key rate) and how common each target code is (a base rate), using
equi-joins and counts only, then ranks for every device its own codes, those its
activity speaks for and the most common codes and keeps the ``top_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.days import latest_snapshot, on_day
from segmenta.functions.joins import sized_broadcast

# Additive smoothing of segment frequencies in the lift weights.
LIFT_SMOOTHING = 1.0
# Devices of average taste added to each activity key, so that a key few devices share says little.
KEY_SMOOTHING = 20.0


def segment_lift_weights(held: DataFrame, seeds: DataFrame,
                         smoothing: float = LIFT_SMOOTHING) -> DataFrame:
    """``(segment, weight)``: smoothed log of a segment's rate among seeds over its rate overall."""
    marked = held.join(seeds.withColumn("is_seed", F.lit(1)), "scode", "left")
    totals = marked.select("scode", "is_seed").distinct().agg(
        F.count(F.lit(1)).alias("n"), F.count("is_seed").alias("s")).first()
    n, s = totals.n, totals.s
    per_segment = marked.groupBy("segment").agg(F.count("is_seed").alias("in_seed"),
                                               F.count(F.lit(1)).alias("in_all"))
    a = F.lit(smoothing)
    weight = (F.log((F.col("in_seed") + a) / (F.lit(s) + 2 * a))
              - F.log((F.col("in_all") + a) / (F.lit(n) + 2 * a)))
    return per_segment.select("segment", weight.alias("weight")).where(F.col("weight") > 0)


def _top(scored: DataFrame, wanted: int) -> DataFrame:
    """Exactly the ``wanted`` best-scoring rows; equal scores are put in an order by a hash of the id.

    Rows are sorted over all tasks and numbered in that order within each. Only the number of rows of
    each task comes back, which tells where the last wanted row lies.
    """
    order = [F.col("score").desc(), F.xxhash64("scode"), F.col("scode"), F.col("scode_type")]
    ranked = (scored.orderBy(*order).select("*", F.spark_partition_id().alias("part"),
                                            F.monotonically_increasing_id().alias("place")).checkpoint())
    left = wanted
    for task in ranked.groupBy("part").agg(F.count("*").alias("rows"), F.min("place").alias("first")).orderBy("part").collect():
        if left <= task.rows:
            return ranked.where(F.col("place") < task.first + left).drop("part", "place")
        left -= task.rows
    return ranked.drop("part", "place")


def lookalike_audience(profiles: DataFrame, members: DataFrame, audience: str,
                       expansion: float = 1.0, smoothing: float = LIFT_SMOOTHING) -> DataFrame:
    """The audience's members plus the non-members that resemble them most.

    Returns ``(custom_segment, scode, scode_type, score, origin)`` with origin
    ``member`` or ``lookalike``.
    """
    # Profiles, seeds and scores are each read several times below: materialize once.
    seeds = (members.where((F.col("custom_segment") == audience) & F.col("scode").isNotNull())
             .select("scode").distinct().checkpoint(eager=True))
    held = (profiles.select("scode", "scode_type", F.explode("segment_list").alias("segment"))
            .checkpoint(eager=True))
    weights = sized_broadcast(segment_lift_weights(held.select("scode", "segment"), seeds,
                                                   smoothing))
    scores = (held.join(weights, "segment").groupBy("scode", "scode_type")
              .agg(F.sum("weight").alias("score")))
    scored = (scores.join(seeds.withColumn("is_seed", F.lit(True)), "scode", "left")
              .checkpoint(eager=True))
    seed_count = seeds.count()
    others = scored.where(F.col("is_seed").isNull())
    other_count = others.count()
    wanted = int(round(seed_count * expansion))
    if wanted <= 0 or other_count == 0:
        chosen = others.limit(0)
    elif wanted >= other_count:
        chosen = others
    else:
        chosen = _top(others, wanted)
    member_rows = (held.select("scode", "scode_type").distinct().join(seeds, "scode")
                   .join(scored.select("scode", "score"), "scode", "left"))
    return (member_rows.select(F.lit(audience).alias("custom_segment"), "scode", "scode_type",
                               F.coalesce("score", F.lit(0.0)).alias("score"),
                               F.lit("member").alias("origin"))
            .unionByName(chosen.select(F.lit(audience).alias("custom_segment"), "scode",
                                       "scode_type", "score", F.lit("lookalike").alias("origin"))))


def persona_codes(persona: DataFrame, day: str) -> DataFrame:
    """``(scode, code)``: distinct persona codes of the newest snapshot not after ``day``."""
    snap = latest_snapshot(persona, day)
    codes = F.explode(F.concat(F.coalesce("ic_segment_list", F.array().cast("array<int>")),
                               F.coalesce("apc_segment_list", F.array().cast("array<int>"))))
    return (snap.select("scode", codes.alias("code")).where(F.col("code").isNotNull())
            .select("scode", F.col("code").cast("string").alias("code")).distinct())


def stored_targets(predictions: DataFrame, day: str) -> DataFrame:
    """``(scode, target)`` of the newest stored prediction snapshot not after ``day``."""
    snap = latest_snapshot(predictions, day)
    return (snap.select("scode", F.explode("target_segments").alias("target"))
            .where(F.col("target").isNotNull())
            .select("scode", F.col("target").cast("string").alias("target")).distinct())


def active_keys(activity: DataFrame, day: str) -> DataFrame:
    """``(scode, key)``: distinct category (``c`` + code) and brand (``b`` + code) keys of ``day``."""
    def keys(column: str, prefix: str) -> F.Column:
        named = F.transform(F.map_keys(column), lambda k: F.concat(F.lit(prefix), k.cast("string")))
        return F.coalesce(named, F.array().cast("array<string>"))

    both = F.concat(keys("cate_map_coupang", "c"), keys("brand_map", "b"))
    return on_day(activity, day).select(F.col("deviceid").alias("scode"),
                                        F.explode(both).alias("key")).distinct()


def train_key_rates(keys: DataFrame, targets: DataFrame, rates: DataFrame, top_k: int = 3,
                    smoothing: float = KEY_SMOOTHING) -> DataFrame:
    """``(key, target, key_rate)``: how often devices with an activity key are predicted a target.

    Learned on devices with both activity and stored targets. Devices are scored by the best of
    their keys, so only a key's ``top_k`` targets can ever be among a device's ``top_k``.
    """
    held = keys.join(targets.select("scode").distinct(), "scode", "left_semi")
    holders = held.groupBy("key").agg(F.count(F.lit(1)).alias("holders"))
    together = held.join(targets, "scode").groupBy("key", "target").agg(F.count(F.lit(1)).alias("n"))
    a = F.lit(smoothing)
    rate = (F.col("n") + a * F.col("base_rate")) / (F.col("holders") + a)
    scored = (together.join(holders, "key").join(sized_broadcast(rates), "target")
              .select("key", "target", rate.alias("key_rate")).where(F.col("key_rate").isNotNull()))
    best = scored.groupBy("key").agg(F.slice(F.sort_array(F.collect_list(
        F.struct("key_rate", "target")), asc=False), 1, top_k).alias("best"))
    return best.select("key", F.explode("best").alias("b")).select("key", "b.target", "b.key_rate")


def train_target_rates(codes: DataFrame, targets: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Per target code: its base rate and the rate at which a device holding it is predicted it.

    Learned on devices that have both persona codes and stored targets, with
    equi-joins and per-code counts only. Returns ``(target, base_rate, carry_rate)``.
    """
    labelled = targets.select("scode").distinct()
    held = codes.join(labelled, "scode", "left_semi")
    n = labelled.count()
    base = targets.groupBy("target").agg(F.count(F.lit(1)).alias("positives"))
    holders = held.groupBy(F.col("code").alias("target")).agg(F.count(F.lit(1)).alias("holders"))
    carried = (held.join(targets, (held.scode == targets.scode) & (held.code == targets.target))
               .groupBy("target").agg(F.count(F.lit(1)).alias("carried")))
    a = F.lit(smoothing)
    base_rate = (F.col("positives") + a) / (F.lit(n) + 2 * a)
    carry_rate = (F.coalesce("carried", F.lit(0)) + base_rate * a) / (F.coalesce("holders", F.lit(0)) + a)
    return (base.join(holders, "target", "left").join(carried, "target", "left")
            .select("target", base_rate.alias("base_rate"), carry_rate.alias("carry_rate")))


def predict_from_rates(rates: DataFrame, codes: DataFrame, devices: DataFrame,
                       top_k: int = 3, keys: DataFrame | None = None,
                       key_rates: DataFrame | None = None) -> DataFrame:
    """``(scode, segment, probability, rank)``: the ``top_k`` most likely target codes.

    A device's candidates are its own persona codes (scored by their carry rate),
    the targets its activity ``keys`` speak for (scored by ``key_rates``) and the
    ``top_k`` most common targets (scored by their base rate); candidates per device
    are bounded by its persona codes plus ``top_k`` for each key and ``top_k``.
    """
    table = sized_broadcast(rates)
    own = (codes.join(devices, "scode", "left_semi").join(table, codes.code == table.target)
           .select("scode", "target", F.greatest("carry_rate", "base_rate").alias("p")))
    # The top_k most common targets (a top-k is the point here) as a literal list.
    popular = [r.target for r in
               rates.orderBy(F.col("base_rate").desc(), "target").limit(top_k).collect()]
    candidates = own
    if popular:
        common = (devices.select("scode", F.explode(F.array(*[F.lit(t) for t in popular]))
                                 .alias("target"))
                  .join(table, "target").select("scode", "target", F.col("base_rate").alias("p")))
        candidates = own.unionByName(common)
    if keys is not None and key_rates is not None:
        active = (keys.join(devices, "scode", "left_semi").join(sized_broadcast(key_rates), "key")
                  .select("scode", "target", F.col("key_rate").alias("p")))
        candidates = candidates.unionByName(active)
    best = candidates.groupBy("scode", "target").agg(F.max("p").alias("p"))
    ranked = best.groupBy("scode").agg(F.slice(F.sort_array(F.collect_list(
        F.struct(F.col("p").alias("probability"), F.col("target").alias("segment"))), asc=False),
        1, top_k).alias("best"))
    return ranked.select("scode", F.posexplode("best").alias("pos", "b")).select(
        "scode", F.col("b.segment").alias("segment"), F.col("b.probability").alias("probability"),
        (F.col("pos") + 1).alias("rank"))


def predict_target_segments(activity: DataFrame, persona: DataFrame, predictions: DataFrame,
                            day: str, top_k: int = 3) -> DataFrame:
    """Predicted target codes for every device active or profiled by persona on ``day``.

    Rates are learned from the newest stored predictions not after ``day``.
    """
    codes = persona_codes(persona, day).checkpoint(eager=True)
    targets = stored_targets(predictions, day).checkpoint(eager=True)
    rates = train_target_rates(codes, targets).checkpoint(eager=True)
    keys = active_keys(activity, day).checkpoint(eager=True)
    key_rates = train_key_rates(keys, targets, rates, top_k)
    active = activity.where(F.col("day") == day).select(F.col("deviceid").alias("scode"))
    devices = codes.select("scode").unionByName(active).distinct()
    return predict_from_rates(rates, codes, devices, top_k, keys, key_rates)
