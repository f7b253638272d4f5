"""Document fingerprints by winnowing: few hashes that still betray every longer match.

All runs of ``GRAM_WORDS`` words are hashed, and from every window of ``WINDOW`` neighbouring
hashes the least is kept, the rightmost of equal ones, with its position. Any passage of at
least ``GRAM_WORDS + WINDOW - 1`` words that two texts share therefore leaves a common hash
in both fingerprints. Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM_WORDS = 4
WINDOW = 4

# Documents per block of neighbours, about, and the most blocks there may be.
BLOCK_ROWS = 2_000
MAX_BLOCKS = 10_000

_POSITIONS = (1 << 32) - 1


def _joined(values: str, distance: int, join) -> Column:
    """Each value joined with the one ``distance`` places on; the last ones with null."""
    rest = F.slice(values, distance + 1, F.greatest(F.size(values), F.lit(1)))
    return F.zip_with(values, rest, join)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of column ``text`` as the array ``name``.

    An element holds a hash in its upper and ``2**32 - 1 - position`` in its lower half, so
    the least element of a window is its least hash furthest to the right. Words are
    separated by white space. A text of fewer than four words is hashed as a whole; a text
    without words has an empty fingerprint, as has a null text.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\t-\r ]+"), lambda word: word != "")
    packed = F.transform(
        F.slice("_grams", 1, F.greatest(F.size("_grams") - (GRAM_WORDS - 1), F.lit(1))),
        lambda gram, i: F.shiftleft(gram.bitwiseAND(0x7FFFFFFF), 32) + (F.lit(_POSITIONS) - i),
    )
    out = df.withColumn("_grams", F.transform(words, lambda word: F.xxhash64(word)))
    for distance in (1, 2):  # runs of 2, then of 4 words
        out = out.withColumn("_grams", _joined("_grams", distance, lambda a, b: F.xxhash64(a, b)))
    out = out.withColumn("_least", packed)
    for distance in (1, 2):  # windows of 2, then of 4 hashes
        out = out.withColumn("_least", _joined("_least", distance, lambda a, b: F.least(a, b)))
    windows = F.slice("_least", 1, F.greatest(F.size("_least") - (WINDOW - 1), F.lit(1)))
    return out.withColumn(name, F.array_distinct(windows)).drop("_grams", "_least")


def likeness(a: str, b: str) -> Column:
    """Share of the hashes of two fingerprints that both have; 1 if both are empty."""
    of_a, of_b = (F.transform(x, lambda value: F.shiftright(value, 32)) for x in (a, b))
    together = F.size(F.array_union(of_a, of_b))
    return F.when(together == 0, 1.0).otherwise(F.size(F.array_intersect(of_a, of_b)) / together)


def _in_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` dealt into blocks of neighbouring ids, each ending with a copy of the next block's first row.

    The last block ends with the first row of all. Adds ``block``, ``wraps`` (sorts that
    last copy behind all others) and ``is_copy``. The driver holds one row for each block.
    """
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    ids = docs.select(place.alias("id"), "doc_id")
    count = max(1, min(MAX_BLOCKS, -(-ids.count() // BLOCK_ROWS)))
    inner = ids.approxQuantile("id", [i / count for i in range(1, count)], 0.1 / count) if count > 1 else []
    bounds = [float("-inf"), *sorted(set(inner)), float("inf")]
    if len(bounds) == 2:
        bounds.insert(1, 0.0)
    blocks = Bucketizer(splits=bounds, inputCol="id", outputCol="block")
    firsts = sorted(
        (row["block"], row["first"])
        for row in blocks.transform(ids).groupBy("block").agg(F.min("doc_id").alias("first")).collect()
    )
    copies = [(first, firsts[i - 1][0], int(i == 0)) for i, (_, first) in enumerate(firsts)]
    places = docs.sparkSession.createDataFrame(copies, "doc_id long, copy_block double, copy_wraps int")
    own = F.struct(F.col("block").alias("block"), F.lit(0).alias("wraps"), F.lit(False).alias("is_copy"))
    copy = F.struct(F.col("copy_block").alias("block"), F.col("copy_wraps").alias("wraps"), F.lit(True).alias("is_copy"))
    return (
        blocks.transform(docs.withColumn("id", place))
        .join(F.broadcast(places), "doc_id", "left")
        .withColumn("place", F.explode(F.when(F.col("copy_block").isNull(), F.array(own)).otherwise(F.array(own, copy))))
        .select("doc_id", "text", "place.*")
    )


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how alike they are.

    ``docs`` has doc_id (unique integers) and text; a null text counts as empty. In the
    edited text the second half (the last ``floor(n_chars / 2)`` characters) gives way to as
    many characters from the beginning of the next document by ascending doc_id; after the
    last comes the first. Returns doc_id, ``n_chars``, the arrays ``fingerprint`` and
    ``edited_fingerprint``, ``edited`` (the text), and ``near_edited`` and ``near_next``, the
    likeness to the edited text and to the next document. Rows with a null doc_id come before
    all others in no set order, and are not what follows the last document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    neighbours = Window.partitionBy("block").orderBy("wraps", "doc_id")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    placed = _in_blocks(docs).withColumn("next_text", F.coalesce(F.lead("text").over(neighbours), F.lit("")))
    found = with_fingerprint(placed, "text", "fingerprint")
    found = found.withColumn("next_fingerprint", F.lead("fingerprint").over(neighbours)).where("not is_copy")
    edited = found.withColumn("n_chars", F.char_length("text").cast("long")).withColumn(
        "edited",
        F.concat(
            F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half)
        ),
    )
    return with_fingerprint(edited, "edited", "edited_fingerprint").select(
        "doc_id",
        "n_chars",
        "edited",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
