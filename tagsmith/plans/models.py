"""Tag models: how each family turns its source rows and rules into assignments.

A model is a plain function ``(source, rules) -> assignments``. ``source`` holds the
fields the family's descriptor selects, key first and feature second; ``rules`` is
(tag_id, rule); the result is (user_id, tag_id) with one row per match. Any function of
that shape can be registered as a new family (see :class:`Family`).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.functions.dates import birth_key, days_since, epoch_local_date
from tagsmith.operators.catalog import Descriptor, integer_bands, text_bands
from tagsmith.operators.features import latest_per_member, top_payment_code
from tagsmith.operators.matching import match_exact, match_range

Model = Callable[[DataFrame, DataFrame], DataFrame]

# Run date and zone used when a caller does not give them.
DEFAULT_TZ = "UTC"


def _key_and_feature(source: DataFrame) -> tuple[str, str]:
    if len(source.columns) < 2:
        raise ValueError("a model source needs a key field and a feature field")
    return source.columns[0], source.columns[1]


@dataclass(frozen=True)
class ExactModel:
    """Attribute families: the feature as it is, matched to literal rules by equality."""

    on_missing: str = "null"

    def __call__(self, source: DataFrame, rules: DataFrame) -> DataFrame:
        key, feature = _key_and_feature(source)
        features = source.select(F.col(key).alias("user_id"), F.col(feature).alias("value"))
        return match_exact(features, rules, on_missing=self.on_missing)


@dataclass(frozen=True)
class DateBandModel:
    """Date bands: the birth key 'yyyyMMdd' compared as text with 'low-high' rule texts."""

    def __call__(self, source: DataFrame, rules: DataFrame) -> DataFrame:
        key, feature = _key_and_feature(source)
        features = source.select(F.col(key).alias("user_id"), birth_key(feature).alias("value"))
        return match_range(features.where(F.col("value").isNotNull()), text_bands(rules))


@dataclass(frozen=True)
class RecencyModel:
    """Purchase recency: days from the latest event's local date to the run date, banded."""

    as_of: object = None
    tz: str = DEFAULT_TZ

    def days(self, latest_per_user: DataFrame) -> DataFrame:
        """(user_id, value) from (user_id, latest) epoch seconds."""
        value = days_since(self.as_of, epoch_local_date(F.col("latest"), self.tz))
        return latest_per_user.select("user_id", value.alias("value")).where(F.col("value").isNotNull())

    def match(self, latest_per_user: DataFrame, rules: DataFrame) -> DataFrame:
        return match_range(self.days(latest_per_user), integer_bands(rules))

    def __call__(self, source: DataFrame, rules: DataFrame) -> DataFrame:
        key, feature = _key_and_feature(source)
        latest = latest_per_member(source, key, feature).select(
            F.col("memberid").alias("user_id"), F.col("latest_finishtime").alias("latest")
        )
        return self.match(latest, rules)


@dataclass(frozen=True)
class PreferenceModel:
    """Most used value per user (ties to the smallest, null only when nothing else), matched to literal rules."""

    on_missing: str = "null"

    def match(self, top_per_user: DataFrame, rules: DataFrame) -> DataFrame:
        """Rules matched to (user_id, value) top values."""
        return match_exact(top_per_user, rules, on_missing=self.on_missing)

    def __call__(self, source: DataFrame, rules: DataFrame) -> DataFrame:
        key, feature = _key_and_feature(source)
        top = top_payment_code(source, key=key, code=feature).select(
            F.col("memberid").alias("user_id"), F.col("paymentcode").alias("value")
        )
        return self.match(top, rules)


def exact_model(on_missing: str = "null") -> Model:
    """A model matching the feature to literal rules by equality."""
    return ExactModel(on_missing)


def date_band_model() -> Model:
    """A model matching the birth key to text date ranges."""
    return DateBandModel()


def recency_model(as_of=None, tz: str = DEFAULT_TZ) -> Model:
    """A model banding the days since the latest event by integer ranges."""
    return RecencyModel(as_of, tz)


def preference_model(on_missing: str = "null") -> Model:
    """A model matching each user's most used value to literal rules."""
    return PreferenceModel(on_missing)


@dataclass(frozen=True)
class Family:
    """A tag family: its catalog id, a display name and the model that assigns its tags.

    ``extra_fields`` are read from the descriptor's source after its ``selectFields`` for
    models that need more than a key and a feature (for example to collapse order versions).
    """

    family_id: int
    name: str
    model: Model
    extra_fields: tuple[str, ...] = ()


def standard_families(as_of=None, tz: str = DEFAULT_TZ) -> dict[int, Family]:
    """The seven modeled families of the shop catalog, keyed by family id."""
    families = [
        Family(4, "gender", exact_model()),
        Family(7, "occupation", exact_model()),
        Family(14, "age band", date_band_model()),
        Family(23, "purchase recency", recency_model(as_of, tz)),
        Family(29, "payment method", preference_model()),
        Family(61, "political status", exact_model()),
        Family(65, "marital status", exact_model()),
    ]
    return {f.family_id: f for f in families}


STANDARD_FAMILY_IDS = (4, 7, 14, 23, 29, 61, 65)

# Where each modeled family's feature lives: index and fields, key first. These equal the
# shop catalog's descriptors; jobs that compute assignments without running the family
# (reports, single-family tag tables) read them directly instead of decoding the catalog.
DEFAULT_SOURCES = {
    4: ("members", ("id", "gender")),
    7: ("members", ("id", "job")),
    14: ("members", ("id", "birthday")),
    23: ("shop_orders", ("memberid", "finishtime")),
    29: ("shop_orders", ("memberid", "paymentcode")),
    61: ("members", ("id", "politicalface")),
    65: ("members", ("id", "marriage")),
}


def default_descriptor(family_id: int) -> Descriptor:
    """The usual source of a modeled family, as a descriptor."""
    index, fields = DEFAULT_SOURCES[family_id]
    return Descriptor(family_id, "Elasticsearch", "", index, "_doc", fields)
