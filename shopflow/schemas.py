"""Declared schemas of the raw input tables and the typed records built from them."""

from pyspark.sql.types import (
    ArrayType, DateType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw site actions, one row per user action as loaded each day.
RAW_VISIT_ACTIONS = _struct(
    ("action_id", LongType()), ("date", StringType()), ("user_id", LongType()),
    ("session_id", StringType()), ("page_id", LongType()), ("action_time", StringType()),
    ("search_keyword", StringType()), ("click_category_id", LongType()),
    ("click_product_id", LongType()), ("order_category_ids", StringType()),
    ("order_product_ids", StringType()), ("pay_category_ids", StringType()),
    ("pay_product_ids", StringType()), ("city_id", LongType()),
)

USER_INFO = _struct(
    ("user_id", LongType()), ("username", StringType()), ("name", StringType()),
    ("age", IntegerType()), ("professional", StringType()), ("gender", StringType()),
)

PRODUCT_INFO = _struct(
    ("product_id", LongType()), ("product_name", StringType()), ("extend_info", StringType()),
)

CITY_INFO = _struct(("city_id", LongType()), ("city_name", StringType()), ("area", StringType()))

# Ad-click messages as read from the message topic.
AD_CLICK_RECORDS = _struct(
    ("kafka_partition", IntegerType()), ("kafka_offset", LongType()),
    ("received_at", TimestampType()), ("value", StringType()),
)

AD_CLICK_LOG = _struct(("line", StringType()))

AD_BLACKLIST = _struct(("user_id", StringType()), ("listed_at", TimestampType()))

RAW_TABLES = {
    "visit_actions": RAW_VISIT_ACTIONS,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ad_click_records": AD_CLICK_RECORDS,
    "ad_click_log": AD_CLICK_LOG,
    "ad_blacklist": AD_BLACKLIST,
}

# Typed action record: one row per action with a valid wall-clock time.
ACTIONS = _struct(
    ("action_id", LongType()), ("action_date", DateType()), ("action_time", TimestampNTZType()),
    ("load_date", DateType()), ("user_id", LongType()), ("session_id", StringType()),
    ("page_id", LongType()), ("search_keyword", StringType()),
    ("click_category_id", LongType()), ("click_product_id", LongType()),
    ("order_category_ids", ArrayType(LongType())), ("order_product_ids", ArrayType(LongType())),
    ("pay_category_ids", ArrayType(LongType())), ("pay_product_ids", ArrayType(LongType())),
    ("city_id", LongType()),
)

# Typed ad click parsed from a topic record.
CLICKS = _struct(
    ("kafka_partition", IntegerType()), ("kafka_offset", LongType()),
    ("received_at", TimestampType()), ("ts", TimestampType()), ("day", DateType()),
    ("area", StringType()), ("city", StringType()), ("user_id", StringType()),
    ("ad_id", StringType()),
)
