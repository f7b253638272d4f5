"""A family defined by the user: an id plus a table-to-table model function.

The shop catalog holds family 70, "order amount band", whose rules are integer ranges of
money spent. No built-in model covers it, so it is registered here as a custom family: its
model collapses order deliveries to their latest version, sums the finished orders' amounts
per member and bands the whole-unit total by the family's valid ranges. Malformed ranges
of the family match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators.catalog import Descriptor, integer_bands
from tagsmith.operators.matching import match_range
from tagsmith.plans.models import Family
from tagsmith.plans.profile_jobs import run_into_store
from tagsmith.plans.runs import family_assignments
from tagsmith.plans.source_jobs import latest_versions
from tagsmith.sources.descriptor import SourceResolver
from tagsmith.sources.tables import read_catalog

FINISHED = 3

# Amounts are summed as exact decimals: a floating-point sum depends on the order rows
# arrive in, which can move a total that sits at a band's edge from one band to the next.
EXACT_AMOUNT = "decimal(38,10)"


def amount_band_model(source: DataFrame, rules: DataFrame) -> DataFrame:
    """(user_id, tag_id): total finished spend per member, summed exactly and floored, within a band's range."""
    key, amount = source.columns[0], source.columns[1]
    latest = latest_versions(source, "id", "modified")
    spent = (
        latest.where((F.col("orderstatus") == FINISHED) & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("user_id"))
        .agg(F.floor(F.sum(F.col(amount).cast(EXACT_AMOUNT))).cast("bigint").alias("value"))
    )
    return match_range(spent.where(F.col("value").isNotNull()), integer_bands(rules))


AMOUNT_BAND = Family(70, "order amount band", amount_band_model, ("id", "modified", "orderstatus"))


def amount_band_tags(spark: SparkSession, root: str) -> DataFrame:
    """(user_id, tag_id): the order amount band assignments of family 70 on their own."""
    catalog = read_catalog(spark, root)
    descriptor = Descriptor(70, "Elasticsearch", "", "shop_orders", "_doc", ("memberid", "orderamount"))
    return family_assignments(catalog, [AMOUNT_BAND], SourceResolver(spark, root), {70: descriptor}).select(
        "user_id", "tag_id"
    )


def custom_model_family(spark: SparkSession, root: str, family: Family = AMOUNT_BAND) -> DataFrame:
    """Run a user-supplied family end to end into the stored profiles; returns the store after it."""
    result = run_into_store(spark, root, [family.family_id], families={family.family_id: family})
    return result.read_store(spark)
