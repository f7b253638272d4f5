"""Tag sets stored as comma-joined text, and their canonical array form.

Canonical text: distinct integer ids, ascending, joined by ',' without spaces; an empty
set is written as null. Parsing splits at ',', trims each token and drops blank ones.
A token that is not a decimal integer makes the whole text invalid, so that a rewrite
never silently loses it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma-joined list of decimal integers, or nothing at all.
_INTEGER_LIST = r"^([0-9]+(,[0-9]+)*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_tokens(text) -> Column:
    """Trimmed, non-blank tokens of a comma-joined text; null for null text.

    Spaces around every comma and at both ends are removed before splitting, which trims
    every token the way ``trim`` does, with expressions that stay in generated code.
    """
    squeezed = F.trim(F.regexp_replace(_col(text), " *, *", ","))
    return F.array_remove(F.split(squeezed, ",", -1), "")


def tokens_are_integers(tokens) -> Column:
    """True when every token is a decimal integer that fits a bigint; true for null or empty."""
    tokens = _col(tokens)
    digits = F.array_join(tokens, ",").rlike(_INTEGER_LIST)
    # a token too long for a bigint casts to null, which the join shows as '#'
    fits = ~F.array_join(tokens.try_cast("array<bigint>"), ",", "#").contains("#")
    return F.coalesce(digits & fits, F.lit(True))


def ids_of_tokens(tokens) -> Column:
    """Tokens read as bigint ids, distinct and ascending; null when there are none.

    Callers must only use this on tokens for which :func:`tokens_are_integers` holds.
    """
    ids = F.sort_array(F.array_distinct(_col(tokens).try_cast("array<bigint>")))
    return F.when(F.size(ids) > 0, ids)


def parse_tag_text(text) -> tuple[Column, Column]:
    """(tag_ids, valid) for a comma-joined tag text.

    tag_ids is null when the text holds no token or a non-integer token.
    """
    tokens = tag_tokens(text)
    valid = tokens_are_integers(tokens)
    return F.when(valid, ids_of_tokens(tokens)), valid


def _distinct_non_null(arr) -> Column:
    """Distinct non-null elements (array set operations treat nulls as equal)."""
    return F.array_except(arr, F.array(F.lit(None).cast("bigint")))


def tag_text(ids) -> Column:
    """Canonical text of an id array: distinct, ascending, ','-joined; null when empty or null."""
    arr = F.sort_array(_distinct_non_null(_col(ids)))
    return F.when(F.size(arr) > 0, F.array_join(arr, ","))


def union_ids(*arrays) -> Column:
    """Union of id arrays treating null arrays as empty; nulls inside are dropped."""
    empty = F.array().cast("array<bigint>")
    parts = [F.coalesce(_col(a), empty) for a in arrays]
    return F.sort_array(_distinct_non_null(F.concat(*parts)))


def except_ids(ids, removed) -> Column:
    """Ids of ``ids`` not in ``removed``; null arrays count as empty."""
    empty = F.array().cast("array<bigint>")
    return F.array_except(F.coalesce(_col(ids), empty), F.coalesce(_col(removed), empty))
