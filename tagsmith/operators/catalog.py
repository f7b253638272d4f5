"""Tag catalog operators: families, their rules, descriptors and ranges.

The catalog is a parent/child table. A level-4 row is a *family*; its ``rule`` is a
source descriptor (``key=value`` pieces joined by ``##``). Its children are the tags,
whose ``rule`` is a literal or an inclusive ``low-high`` range. The catalog is a small
dimension table whose derived rule tables Spark broadcasts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five keys a source descriptor must hold, each exactly once.
DESCRIPTOR_KEYS = ("inType", "esNodes", "esIndex", "esType", "selectFields")

# Families whose rules are ranges rather than literals.
RANGE_FAMILIES = (14, 23, 70)


def family_rule(catalog: DataFrame) -> DataFrame:
    """Descriptor rule of every family (level-4 row), retired ones included."""
    return catalog.where(F.col("level") == 4).select(F.col("id").alias("family_id"), "rule")


def family_rules(catalog: DataFrame, family_id: int) -> DataFrame:
    """The tag rules of one family: its direct children as (tag_id, rule)."""
    return catalog.where(F.col("pid") == F.lit(family_id)).select(
        F.col("id").alias("tag_id"), "rule"
    )


def family_tag_ids(catalog: DataFrame, family_ids) -> list[int]:
    """The ids of all tags of ``family_ids``, ascending."""
    own = catalog.where(F.col("pid").isin([int(f) for f in family_ids]))
    return own.agg(F.sort_array(F.collect_set("id"))).first()[0]


def all_family_rules(catalog: DataFrame) -> DataFrame:
    """(family_id, tag_id, rule) for every child of a level-4 row."""
    families = catalog.where(F.col("level") == 4).select(F.col("id").alias("family_id"))
    return catalog.join(families, F.col("pid") == F.col("family_id")).select(
        "family_id", F.col("id").alias("tag_id"), "rule"
    )


def subtree(catalog: DataFrame, family_id: int) -> DataFrame:
    """A family's own row and its direct children: (id, pid, rule)."""
    f = F.lit(family_id)
    return catalog.where((F.col("id") == f) | (F.col("pid") == f)).select("id", "pid", "rule")


def _descriptor_columns(rule: Column) -> dict[str, Column]:
    pieces = F.split(rule, "##", -1)
    keys = F.transform(pieces, lambda p: F.substring_index(p, "=", 1))
    every_piece_has_eq = F.forall(pieces, lambda p: F.instr(p, "=") > 0)
    wanted = F.array(*[F.lit(k) for k in DESCRIPTOR_KEYS])
    missing = F.array_except(wanted, keys)
    unknown = F.array_except(keys, wanted)
    repeated = F.filter(
        F.array_distinct(keys), lambda k: F.size(F.filter(keys, lambda x: x == k)) > 1
    )
    valid = (
        rule.isNotNull()
        & every_piece_has_eq
        & (F.size(missing) == 0)
        & (F.size(unknown) == 0)
        & (F.size(repeated) == 0)
    )
    error = F.when(rule.isNull(), F.lit("rule is null")).otherwise(
        F.concat_ws(
            "; ",
            F.when(~every_piece_has_eq, F.lit("a piece has no '='")),
            F.when(F.size(missing) > 0, F.concat(F.lit("missing key: "), F.array_join(missing, ","))),
            F.when(F.size(unknown) > 0, F.concat(F.lit("unknown key: "), F.array_join(unknown, ","))),
            F.when(F.size(repeated) > 0, F.concat(F.lit("repeated key: "), F.array_join(repeated, ","))),
        )
    )

    def value(key: str) -> Column:
        piece = F.get(F.filter(pieces, lambda p: F.substring_index(p, "=", 1) == F.lit(key)), 0)
        return F.when(valid, F.substring(piece, F.instr(piece, "=") + 1, 1 << 30))

    fields = F.transform(F.split(value("selectFields"), ",", -1), lambda f: F.trim(f))
    return {
        "in_type": value("inType"),
        "es_nodes": value("esNodes"),
        "es_index": value("esIndex"),
        "es_type": value("esType"),
        "select_fields": F.when(valid, fields),
        "valid": valid,
        "error": F.when(~valid, error),
    }


def decode_descriptors(catalog: DataFrame) -> DataFrame:
    """Decode every family's descriptor into its five source fields.

    A piece is split at its first '=' so a value keeps any further '='. A descriptor is
    valid when every piece has an '=' and the keys are exactly the five descriptor keys,
    each once. Invalid rows carry null fields and an ``error`` message.
    """
    cols = _descriptor_columns(F.col("rule"))
    return family_rule(catalog).select(
        "family_id", *[c.alias(name) for name, c in cols.items()]
    )


_RANGE = r"^\s*([0-9]+)\s*-\s*([0-9]+)\s*$"


def _with_range_bounds(df: DataFrame, rule: str = "rule") -> DataFrame:
    """Adds (low, high, valid) for a 'low-high' rule of two decimal numbers with low <= high.

    The bounds are extracted once in a first projection and checked in a second, so each
    regular expression runs once per rule.
    """
    extracted = df.withColumns(
        {
            "__shaped": F.coalesce(F.col(rule).rlike(_RANGE), F.lit(False)),
            "__low": F.regexp_extract(rule, _RANGE, 1).try_cast("bigint"),
            "__high": F.regexp_extract(rule, _RANGE, 2).try_cast("bigint"),
        }
    )
    valid = F.coalesce(
        F.col("__shaped") & F.col("__low").isNotNull() & F.col("__high").isNotNull()
        & (F.col("__low") <= F.col("__high")),
        F.lit(False),
    )
    return extracted.withColumn("valid", valid).select(
        *df.columns,
        F.when(F.col("valid"), F.col("__low")).alias("low"),
        F.when(F.col("valid"), F.col("__high")).alias("high"),
        "valid",
    )


def decode_ranges(catalog: DataFrame, families=RANGE_FAMILIES) -> DataFrame:
    """Integer bounds of the range rules of ``families``; malformed rules are flagged invalid."""
    children = catalog.where(F.col("pid").isin(list(families))).select(
        F.col("pid").alias("family_id"), F.col("id").alias("tag_id"), "rule"
    )
    return _with_range_bounds(children).select("family_id", "tag_id", "low", "high", "valid")


def text_bands(rules: DataFrame) -> DataFrame:
    """(tag_id, low, high) of text ranges: the texts before and after a rule's single '-'."""
    parts = F.split(F.col("rule"), "-", -1)
    return rules.where(F.size(parts) == 2).select(
        "tag_id", F.get(parts, 0).alias("low"), F.get(parts, 1).alias("high")
    )


def integer_bands(rules: DataFrame) -> DataFrame:
    """(tag_id, low, high) of the valid integer ranges among ``rules``."""
    return _with_range_bounds(rules.select("tag_id", "rule")).where("valid").select("tag_id", "low", "high")


@dataclass(frozen=True)
class Descriptor:
    family_id: int
    in_type: str
    es_nodes: str
    es_index: str
    es_type: str
    select_fields: tuple[str, ...]


class CatalogError(ValueError):
    """The catalog cannot drive the requested run."""


def family_descriptors(catalog: DataFrame, family_ids) -> dict[int, Descriptor]:
    """Decoded descriptors of ``family_ids``; fails unless each has exactly one valid family row."""
    wanted = sorted(set(int(f) for f in family_ids))
    rows = catalog.where(F.col("id").isin(wanted) & (F.col("level") == 4)).transform(decode_descriptors).collect()
    found: dict[int, list] = {}
    for r in rows:
        found.setdefault(r["family_id"], []).append(r)
    out = {}
    for f in wanted:
        got = found.get(f, [])
        if len(got) != 1:
            raise CatalogError(f"family {f}: expected exactly one family row, found {len(got)}")
        r = got[0]
        if not r["valid"]:
            raise CatalogError(f"family {f}: invalid descriptor ({r['error']})")
        out[f] = Descriptor(
            f, r["in_type"], r["es_nodes"], r["es_index"], r["es_type"], tuple(r["select_fields"])
        )
    return out
