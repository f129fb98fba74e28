"""Declared schemas of the raw event logs, as the collectors deliver them.

Times are epoch numbers: seconds unless the column says ``ms``. Reading with
these schemas (never inferring) keeps types stable across files and lets a
bad file fail fast.
"""

from pyspark.sql import types as T

BEHAVIOR_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

ACCESS_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

AD_CLICK_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()),
])

MARKETING_LOG = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])

LOGIN_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.LongType()),
])

ORDER_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("ts", T.LongType()),
])

RECEIPT_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])

SENSOR_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("ingest_ms", T.LongType()),
])

PROFILE_FEED = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

TABLES = {
    "behavior_log": BEHAVIOR_LOG,
    "access_lines": ACCESS_LINES,
    "ad_click_log": AD_CLICK_LOG,
    "marketing_log": MARKETING_LOG,
    "login_log": LOGIN_LOG,
    "order_log": ORDER_LOG,
    "receipt_log": RECEIPT_LOG,
    "sensor_log": SENSOR_LOG,
    "profile_feed": PROFILE_FEED,
}
