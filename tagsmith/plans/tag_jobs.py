"""Assignment jobs: each modeled family's (user_id, tag_id) rows over the shop tables.

Each job takes the session and the folder holding the tables and returns a DataFrame;
nothing is collected. Each family reads the source that ``plans.models`` lists for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators.catalog import family_rules
from tagsmith.operators.features import top_payment_code
from tagsmith.operators.matching import match_exact, require_rules
from tagsmith.plans.models import (
    DEFAULT_TZ,
    STANDARD_FAMILY_IDS,
    Family,
    default_descriptor,
    standard_families,
)
from tagsmith.plans.runs import family_assignments
from tagsmith.session import stored
from tagsmith.sources.descriptor import SourceResolver
from tagsmith.sources.tables import read_catalog

# Run date the shop's tag tables are computed for; pass as_of=None to tag as of today.
DEFAULT_AS_OF = "2022-12-21"


def assignments_of(
    spark: SparkSession,
    root: str,
    family_ids=STANDARD_FAMILY_IDS,
    as_of=DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    families: dict[int, Family] | None = None,
) -> DataFrame:
    """(family_id, user_id, tag_id) of the given modeled families, read from their usual sources."""
    families = families or standard_families(as_of, tz)
    catalog = read_catalog(spark, root)
    chosen = [families[int(f)] for f in family_ids]
    descriptors = {f.family_id: default_descriptor(f.family_id) for f in chosen}
    return family_assignments(catalog, chosen, SourceResolver(spark, root), descriptors)


def _one_family(spark, root, family_id, as_of=DEFAULT_AS_OF, tz=DEFAULT_TZ) -> DataFrame:
    return assignments_of(spark, root, [family_id], as_of, tz).select("user_id", "tag_id")


def tag_gender(spark: SparkSession, root: str) -> DataFrame:
    """Gender tags: members.gender equal to a rule text of family 4; unmatched give a null tag."""
    return _one_family(spark, root, 4)


def tag_job(spark: SparkSession, root: str) -> DataFrame:
    """Occupation tags: members.job equal to a rule text of family 7."""
    return _one_family(spark, root, 7)


def tag_marriage(spark: SparkSession, root: str) -> DataFrame:
    """Marital-status tags: members.marriage equal to a rule text of family 65."""
    return _one_family(spark, root, 65)


def tag_politics(spark: SparkSession, root: str) -> DataFrame:
    """Political-status tags: members.politicalface equal to a rule text of family 61."""
    return _one_family(spark, root, 61)


def tag_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Age-band tags: the birth key within a family-14 text range, both ends included."""
    return _one_family(spark, root, 14)


def tag_recency(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Purchase-recency tags: days since the latest finished order within a family-23 range."""
    return _one_family(spark, root, 23, as_of, tz)


def tag_payment(spark: SparkSession, root: str) -> DataFrame:
    """Payment-method tags: the most used payment code mapped to a family-29 rule."""
    return _one_family(spark, root, 29)


def all_family_assignments(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Assignments of all seven modeled families in one table, marked with their family."""
    return assignments_of(spark, root, STANDARD_FAMILY_IDS, as_of, tz)


def payment_lookup_strict(spark: SparkSession, root: str) -> DataFrame:
    """Payment-method tags that fail the job when a member's top code has no rule.

    The orders are aggregated once, into a stored table of top codes; the check fails before
    any tag row is produced.
    """
    catalog = read_catalog(spark, root)
    source = SourceResolver(spark, root).read(default_descriptor(29))
    key, code = source.columns[0], source.columns[1]
    top = top_payment_code(source, key=key, code=code).select(
        F.col("memberid").alias("user_id"), F.col("paymentcode").alias("value")
    )
    top = stored(top, "top-codes")
    rules = family_rules(catalog, 29)
    require_rules(top, rules)
    return match_exact(top, rules, on_missing="error")
