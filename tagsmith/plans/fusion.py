"""Planning several families that read the same source as one scan and one join.

Every built-in model turns a user into one feature value and matches it to rules by
equality or by an inclusive range. Families over the same source and key are therefore
computed together: the source is scanned once (event sources are aggregated once per
user), and every family's value is checked by the family's own condition:

* ``eq``: the text feature equals the rule text (exact and preference families);
* ``text_range``: low <= text feature <= high, compared as text (date bands);
* ``num_range``: low <= number feature <= high (recency bands).

A family run needs each user's tags only, so there a user stays one row. Where a result
names the family of a tag, each user becomes one row per family, and a single join keyed on
the family id matches them all.

Unmatched rows keep a null tag for equality families and are dropped for range families,
as each model does on its own. For order sources both the latest time and the most used
value come from one aggregation per member whose buffers (a maximum and a small map of
value counts) are combined map-side, so a member holding a large share of the orders
costs one partial row per task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagsmith.functions.dates import birth_key, days_since, epoch_local_date
from tagsmith.operators.catalog import Descriptor, family_rules, integer_bands, text_bands
from tagsmith.plans.models import DateBandModel, ExactModel, Family, PreferenceModel, RecencyModel
from tagsmith.sources.descriptor import SourceResolver

ROW_MODELS = (ExactModel, DateBandModel)
EVENT_MODELS = (RecencyModel, PreferenceModel)


def fusable(family: Family) -> bool:
    """Built-in models whose unmatched rows are kept as null (equality) or dropped (ranges)."""
    model = family.model
    if family.extra_fields:
        return False
    if isinstance(model, (ExactModel, PreferenceModel)):
        return model.on_missing == "null"
    return isinstance(model, (DateBandModel, RecencyModel))


def _kind(family: Family) -> str:
    if isinstance(family.model, (ExactModel, PreferenceModel)):
        return "eq"
    if isinstance(family.model, DateBandModel):
        return "text_range"
    return "num_range"


def rule_table(catalog: DataFrame, families: list[Family]) -> DataFrame:
    """(r_family, r_tag, r_text, r_lo_text, r_hi_text, r_lo, r_hi) for the families' rules."""
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    parts = []
    for fam in families:
        fid = F.lit(fam.family_id).cast("bigint").alias("r_family")
        rules = family_rules(catalog, fam.family_id)
        kind = _kind(fam)
        if kind == "eq":
            part = rules.select(fid, F.col("tag_id").alias("r_tag"), F.col("rule").alias("r_text"),
                                null_s.alias("r_lo_text"), null_s.alias("r_hi_text"), null_l.alias("r_lo"), null_l.alias("r_hi"))
        elif kind == "text_range":
            part = text_bands(rules).select(fid, F.col("tag_id").alias("r_tag"), null_s.alias("r_text"),
                                            F.col("low").alias("r_lo_text"), F.col("high").alias("r_hi_text"),
                                            null_l.alias("r_lo"), null_l.alias("r_hi"))
        else:
            part = integer_bands(rules).select(fid, F.col("tag_id").alias("r_tag"), null_s.alias("r_text"),
                                               null_s.alias("r_lo_text"), null_s.alias("r_hi_text"),
                                               F.col("low").alias("r_lo"), F.col("high").alias("r_hi"))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _value(family: Family) -> str:
    return f"value_{family.family_id}"


def _row_features(source: DataFrame, key: str, families, fields) -> DataFrame:
    values = []
    for fam in families:
        col = F.col(fields[fam.family_id])
        values.append((birth_key(col) if isinstance(fam.model, DateBandModel) else col).alias(_value(fam)))
    return source.select(F.col(key).cast("bigint").alias("user_id"), *values)


def _event_features(source: DataFrame, key: str, families, fields) -> DataFrame:
    aggs, values = [], []
    for fam in families:
        field, name = F.col(fields[fam.family_id]), _value(fam)
        if isinstance(fam.model, RecencyModel):
            aggs.append(F.max(field).alias(name))
            days = days_since(fam.model.as_of, epoch_local_date(F.col(name), fam.model.tz))
            values.append(days.cast("bigint").alias(name))
        else:
            aggs.append(F.mode(field, deterministic=True).alias(name))
            values.append(F.col(name))
    per_user = source.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("user_id")).agg(*aggs)
    return per_user.select(F.col("user_id").cast("bigint").alias("user_id"), *values)


def user_features(
    families: list[Family],
    descriptors: dict[int, Descriptor],
    resolver: SourceResolver,
) -> DataFrame | None:
    """One row per user with a column ``value_<family id>`` for every family, from one scan.

    Returns None when the families cannot be planned together (a custom model, mixed row
    and event models, or a non-text feature).
    """
    if not all(fusable(f) for f in families):
        return None
    row_level = all(isinstance(f.model, ROW_MODELS) for f in families)
    event_level = all(isinstance(f.model, EVENT_MODELS) for f in families)
    if not (row_level or event_level):
        return None
    first = descriptors[families[0].family_id]
    key = first.select_fields[0]
    if any(descriptors[f.family_id].select_fields[0] != key or descriptors[f.family_id].es_index != first.es_index
           for f in families):
        return None
    fields = {f.family_id: descriptors[f.family_id].select_fields[1] for f in families}
    source = resolver.read(replace(first, select_fields=tuple(dict.fromkeys([key, *fields.values()]))))
    text_fields = [fields[f.family_id] for f in families if not isinstance(f.model, RecencyModel)]
    if any(not isinstance(source.schema[c].dataType, StringType) for c in text_fields):
        return None
    build = _row_features if row_level else _event_features
    return build(source, key, families, fields)


def feature_rows(
    families: list[Family],
    descriptors: dict[int, Descriptor],
    resolver: SourceResolver,
) -> DataFrame | None:
    """(family_id, user_id, text, num): the values of :func:`user_features`, a row for each."""
    users = user_features(families, descriptors, resolver)
    if users is None:
        return None
    structs = []
    for fam in families:
        value, numeric = F.col(_value(fam)), _kind(fam) == "num_range"
        structs.append(
            F.struct(
                F.lit(fam.family_id).cast("bigint").alias("family_id"),
                (F.lit(None) if numeric else value).cast("string").alias("text"),
                (value if numeric else F.lit(None)).cast("bigint").alias("num"),
            )
        )
    rows = users.select("user_id", F.explode(F.array(*structs)).alias("f"))
    return rows.select("f.family_id", "user_id", "f.text", "f.num")


def _match_condition():
    """A feature row matches a rule of its own family by equality or by an inclusive range."""
    return (F.col("family_id") == F.col("r_family")) & (
        (F.col("r_text").isNotNull() & (F.col("text") == F.col("r_text")))
        | (F.col("r_lo_text").isNotNull() & (F.col("text") >= F.col("r_lo_text")) & (F.col("text") <= F.col("r_hi_text")))
        | (F.col("r_lo").isNotNull() & (F.col("num") >= F.col("r_lo")) & (F.col("num") <= F.col("r_hi")))
    )


def count_tagged(catalog: DataFrame, families: list[Family], features: DataFrame) -> DataFrame:
    """(family_id, users_in, users_tagged): feature rows of each family, and those that match a rule.

    Users are counted by value first, so rules meet each distinct value once.
    """
    value = ["family_id", "text", "num"]
    values = features.groupBy(*value).agg(F.count(F.lit(1)).alias("users"))
    met = values.join(rule_table(catalog, families), _match_condition(), "left")
    # overlapping rules repeat a value
    once = met.groupBy(*value).agg(F.max("users").alias("users"), F.count("r_tag").alias("rules"))
    tagged = F.when(F.col("rules") > 0, F.col("users")).otherwise(0)
    return once.groupBy("family_id").agg(F.sum("users").alias("users_in"), F.sum(tagged).alias("users_tagged"))


def match_feature_rows(
    catalog: DataFrame, families: list[Family], features: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """(family_id, user_id, tag_id) of feature rows matched in one broadcast join.

    Unmatched rows keep a null tag for equality families; for range families they are
    dropped unless ``keep_unmatched`` (used to count the users a family could tag).
    """
    joined = features.join(rule_table(catalog, families), _match_condition(), "left")
    ranged = [f.family_id for f in families if _kind(f) != "eq"]
    if ranged and not keep_unmatched:
        joined = joined.where(F.col("r_tag").isNotNull() | ~F.col("family_id").isin(ranged))
    return joined.select("family_id", "user_id", F.col("r_tag").alias("tag_id"))


def fused_assignments(
    catalog: DataFrame,
    families: list[Family],
    descriptors: dict[int, Descriptor],
    resolver: SourceResolver,
) -> DataFrame | None:
    """(family_id, user_id, tag_id) of families sharing one source and key, or None when
    they cannot be planned together."""
    features = feature_rows(families, descriptors, resolver)
    if features is None:
        return None
    return match_feature_rows(catalog, families, features)


def fused_tag_sets(
    catalog: DataFrame,
    families: list[Family],
    descriptors: dict[int, Descriptor],
    resolver: SourceResolver,
) -> DataFrame | None:
    """(user_id, tag_ids): the tags of :func:`fused_assignments` without a row for each family.

    A user stays one row through a join for every family; only rules that overlap or repeat
    add rows. Families without a match leave nulls in the array.
    """
    users = user_features(families, descriptors, resolver)
    if users is None:
        return None
    tags = []
    for fam in families:
        kind, value, tag = _kind(fam), F.col(_value(fam)), f"tag_{fam.family_id}"
        rules = family_rules(catalog, fam.family_id)
        if kind == "eq":
            rules = rules.select(F.col("tag_id").alias(tag), "rule")
            users = users.join(rules, value == F.col("rule"), "left").drop("rule")
        else:
            bands = text_bands(rules) if kind == "text_range" else integer_bands(rules)
            bands = bands.select(F.col("tag_id").alias(tag), "low", "high")
            users = users.join(bands, value.between(F.col("low"), F.col("high")), "left").drop("low", "high")
        tags.append(F.col(tag))
    if all(_kind(fam) != "eq" for fam in families):  # such families have no row for users without a match
        users = users.where(F.coalesce(*tags).isNotNull())
    return users.select("user_id", F.array(*tags).alias("tag_ids"))
