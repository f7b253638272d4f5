"""Declared schemas of the tagging engine's tables.

Every reader in the package passes one of these to ``spark.read.schema`` so that a
source with a drifted or missing column fails loudly instead of being re-inferred.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TAG_CATALOG = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("industry", StringType()),
        StructField("rule", StringType()),
        StructField("business", StringType()),
        StructField("level", IntegerType()),
        StructField("pid", LongType()),
        StructField("ctime", TimestampType()),
        StructField("utime", TimestampType()),
        StructField("state", IntegerType()),
        StructField("remark", StringType()),
    ]
)

MEMBERS = StructType(
    [
        StructField("id", LongType()),
        StructField("username", StringType()),
        StructField("email", StringType()),
        StructField("mobile", StringType()),
        StructField("gender", StringType()),
        StructField("birthday", StringType()),
        StructField("job", StringType()),
        StructField("marriage", StringType()),
        StructField("politicalface", StringType()),
        StructField("channel", StringType()),
        StructField("registertime", TimestampType()),
        StructField("lastlogintime", TimestampType()),
        StructField("modified", TimestampType()),
        StructField("remark", StringType()),
    ]
)

SHOP_ORDERS = StructType(
    [
        StructField("id", LongType()),
        StructField("ordersn", StringType()),
        StructField("memberid", LongType()),
        StructField("productname", StringType()),
        StructField("paymentcode", StringType()),
        StructField("paymentname", StringType()),
        StructField("orderamount", DoubleType()),
        StructField("orderstatus", IntegerType()),
        StructField("finishtime", LongType()),
        StructField("couponcode", StringType()),
        StructField("modified", TimestampType()),
    ]
)

PROFILE_STORE = StructType(
    [
        StructField("user_id", LongType()),
        StructField("tags_id", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

# When each run of the store began and became the store; never committed when it stopped partway.
PROFILE_RUNS = StructType(
    [
        StructField("version", LongType()),
        StructField("started_at", TimestampType()),
        StructField("committed_at", TimestampType()),
    ]
)

PROFILE_VERSIONS = StructType(
    [
        StructField("version", LongType()),
        StructField("user_id", LongType()),
        StructField("tags_id", StringType()),
    ]
)

# A store version written by a run: the profile columns plus the quarantine flag.
FLAGGED_STORE = StructType(PROFILE_STORE.fields + [StructField("quarantined", BooleanType())])

# The shape every tag model returns: one row per user and matched tag (tag may be null).
ASSIGNMENTS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("tag_id", LongType()),
    ]
)

PARSED_PROFILE = StructType(
    [
        StructField("user_id", LongType()),
        StructField("tag_ids", ArrayType(LongType())),
        StructField("valid", BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "tag_catalog": TAG_CATALOG,
    "members": MEMBERS,
    "shop_orders": SHOP_ORDERS,
    "profile_store": PROFILE_STORE,
    "value_catalog": TAG_CATALOG,
    "profile_runs": PROFILE_RUNS,
    "profile_versions": PROFILE_VERSIONS,
}
