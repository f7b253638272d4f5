"""Row-wise text and number features that the reference's examples computed with Python UDFs.

They are plain built-in expressions here: null in, null out, and no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_upper(text) -> Column:
    """Upper-case by the full, locale-independent Unicode mapping ('ß' -> 'SS').

    Plain ``upper`` follows the executors' default locale; upper-casing under the ICU root
    collation does not. The result is turned back into an ordinary binary-collated string.
    """
    return F.collate(F.upper(F.collate(_col(text), "UNICODE")), "UTF8_BINARY")


def upper_with_suffix(name, suffix: str = " family") -> Column:
    """Upper-case by the full Unicode mapping and append ``suffix``; null stays null."""
    return F.concat(full_upper(name), F.lit(suffix))


def code_point_length(text) -> Column:
    """Number of Unicode code points, spaces included."""
    return F.char_length(_col(text))


def plus_one(value) -> Column:
    return _col(value) + F.lit(1)
