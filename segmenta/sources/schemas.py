"""Declared schemas of every input and output table.

Inputs are read with these schemas (never inferred), so a partition column such
as ``day`` stays text and a missing column fails at once instead of later.
"""

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, MapType,
    StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()

# ---- code tables ----------------------------------------------------------
TARGET_SEGMENTS = _schema(("tsegment_cd", IntegerType()), ("name", S), ("description", S),
                          ("target_type", S))
CATEGORY_INFO = _schema(("lv1_name", S), ("lv2_name", S), ("lv3_name", S), ("lv4_name", S),
                        ("lv1_code", S), ("lv2_code", S), ("lv3_code", S), ("lv4_code", S),
                        ("day", S))
ADMIN_CODES = _schema(("admin_code", S), ("r1", S), ("r2", S), ("r3", S))
BRAND_CODES = _schema(("idx", LongType()), ("old_code", S), ("new_code", S), ("segment", S),
                      ("table_name", S), ("description", S), ("exposure", S))

# ---- daily per-device sources ---------------------------------------------
USER_ACTIVITY = _schema(("deviceid", S),
                        ("cate_map_coupang", MapType(IntegerType(), IntegerType())),
                        ("brand_map", MapType(IntegerType(), IntegerType())), ("day", S))
PERSONA_COUNT = _schema(("scode", S), ("ic_segment_list", ArrayType(IntegerType())),
                        ("apc_segment_list", ArrayType(IntegerType())), ("day", S))
GEO_LOCATIONS = _schema(("scode", S), ("home_address", S), ("work_address", S), ("day", S))
PREDICT_SEGMENTS = _schema(("scode", S), ("target_segments", ArrayType(IntegerType())), ("day", S))
PREDICTION_CARRIER = _schema(("scode", S), ("pred_carrier", IntegerType()), ("day", S))

# ---- events and stored rules ------------------------------------------------
RETARGETING_EVENTS = _schema(("event_id", LongType()), ("deviceid", S), ("platform", S),
                             ("event_name", S), ("price", S), ("event_time", TimestampNTZType()),
                             ("day", S))
LIST_RULES = _schema(("custom_segment", S), ("stat", S), ("word_list", ArrayType(S)),
                     ("segment_list", ArrayType(S)), ("segment_sign", S), ("day", S))
QUERY_RULES = _schema(("custom_segment", S), ("stat", S), ("query", S), ("day", S))

INPUTS = {
    "target_segments": TARGET_SEGMENTS,
    "category_info": CATEGORY_INFO,
    "admin_codes": ADMIN_CODES,
    "brand_codes": BRAND_CODES,
    "user_activity": USER_ACTIVITY,
    "persona_count": PERSONA_COUNT,
    "geo_locations": GEO_LOCATIONS,
    "predict_segments": PREDICT_SEGMENTS,
    "prediction_carrier": PREDICTION_CARRIER,
    "retargeting_events": RETARGETING_EVENTS,
    "list_rules": LIST_RULES,
    "query_rules": QUERY_RULES,
}

# Tables that only some jobs need.
OPTIONAL_INPUTS = {
    "confirmed_segments": _schema(("scode", S), ("target_segments", ArrayType(IntegerType())), ("day", S)),
}

# Daily per-device sources with their device id column.
DEVICE_SOURCES = {
    "user_activity": "deviceid",
    "persona_count": "scode",
    "geo_locations": "scode",
    "predict_segments": "scode",
    "prediction_carrier": "scode",
    "retargeting_events": "deviceid",
}

# ---- outputs ----------------------------------------------------------------
DICTIONARY_COLUMNS = ["old_code", "new_code", "segment", "table_name", "description", "exposure"]
DICTIONARY = _schema(*[(c, S) for c in DICTIONARY_COLUMNS], ("day", S))
PROFILES = _schema(("scode", S), ("segment_list", ArrayType(S)), ("day", S), ("scode_type", S))
MEMBERS = _schema(("scode", S), ("custom_segment", S), ("day", S), ("scode_type", S))
MEMBER_LISTS = _schema(("scode", S), ("segment_list", ArrayType(S)), ("scode_type", S), ("day", S))
SPANS = _schema(("scode", S), ("segment", S), ("first_day", S), ("day", S))
AUDIENCE_SUMMARIES = _schema(("custom_segment", S), ("devices", BinaryType()), ("day", S))
CLEAN_EVENTS = _schema(("event_id", LongType()), ("deviceid", S), ("platform", S),
                       ("event_name", S), ("price", S), ("event_time", TimestampNTZType()),
                       ("day", S), ("price_value", DoubleType()))

PAIRS = _schema(("scode", S), ("segment", S))
BOOL = BooleanType()
