"""Compression of vectors to short codes by a codebook for each part of the vector.

A vector of whole numbers is cut into equal parts, and each part is replaced by the number of
the nearest entry in its position's codebook. The codebooks are learned by Lloyd's rounds on
resident members: every part lives with the owner of its current entry, under the key
(position, entry, salt). Owners compare their members with the new entries, and only the
members that are now nearest to another one move there in the next shuffle; then each
owner's sums give the next entries. Equal parts of a batch travel as one with a count, and
the salt splits large groups of members over several owners.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.session import stored

# Components beyond it are taken as it, so that squared distances fit in 64 bits.
LARGEST = 1 << 26
# Members that one owner holds, about.
OWNER_MEMBERS = 1_000_000

_ROWS = 4096


@dataclass(frozen=True)
class Codebooks:
    """The ``entries`` by position, entry and component, all whole numbers."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all numbers, joined by commas, in the order of ``entries``."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def nearest(self, position: int, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance; ties go to the lower number."""
        found, distances = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        for start in range(0, len(parts), _ROWS):
            rows = slice(start, start + _ROWS)
            apart = ((parts[rows, None, :] - self.entries[position][None]) ** 2).sum(axis=2)
            found[rows] = apart.argmin(axis=1)
            distances[rows] = np.take_along_axis(apart, found[rows, None], 1)[:, 0]
        return found, distances


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` (vec_id, embedding, label) that can be coded.

    Drops null and empty vectors, those with a null, NaN or infinite component, and those
    whose length is not the usual one.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    kept = kept.where((F.size("embedding") > 0) & finite)
    usual = kept.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    return kept.where(F.size("embedding") == F.lit(usual))


def whole_numbers(embeddings: pa.Array, scale: int, positions: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, by vector, position and component."""
    flat = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64)
    return scaled.reshape(len(embeddings), positions, -1)


def first_entries(vectors: DataFrame, entries: int, scale: int, positions: int) -> Codebooks:
    """Codebooks made of the vectors with the smallest ids."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("vec_id", "embedding").toArrow()
    numbers = whole_numbers(first.column("embedding").combine_chunks(), scale, positions)
    return Codebooks(numbers.transpose(1, 0, 2))


def _parts_with_owner(vectors: DataFrame, books: Codebooks, scale: int) -> DataFrame:
    """Every part as (position, entry, part, n): equal parts of a batch are one row with their count."""
    positions = len(books.entries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = whole_numbers(batch.column("embedding"), scale, positions)
            for position in range(positions):
                parts, counts = np.unique(numbers[:, position], axis=0, return_counts=True)
                entry, _ = books.nearest(position, parts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(parts), position, np.int32)),
                        pa.array(entry.astype(np.int32)),
                        pa.FixedSizeListArray.from_arrays(pa.array(parts.astype(np.int32).ravel()), parts.shape[1]).cast(pa.list_(pa.int32())),
                        pa.array(counts),
                    ],
                    ["position", "entry", "part", "n"],
                )

    return vectors.select("embedding").mapInArrow(run, "position int, entry int, part array<int>, n long")


def _nearest_now(books: Codebooks) -> Column:
    """The nearest entry of each resident part."""

    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for position, part in columns:
            position = position.to_numpy()
            parts = part.flatten().to_numpy().astype(np.int64).reshape(len(position), -1)
            found = np.zeros(len(position), np.int32)
            for here in np.unique(position):
                rows = position == here
                found[rows] = books.nearest(here, parts[rows])[0]
            yield pa.array(found)

    return F.arrow_udf(run, "int")("position", "part")


def _to_owners(members: DataFrame, salts: int) -> DataFrame:
    return members.repartition("position", "entry", F.pmod(F.xxhash64("part"), F.lit(salts)))


def _mean_entries(members: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry as the mean of its members, rounded down; entries without members stay."""
    entries = books.entries.copy()
    sums = [F.sum(F.element_at("part", i + 1) * F.col("n")).alias(f"sum{i}") for i in range(entries.shape[2])]
    for position, entry, n, *total in members.groupBy("position", "entry").agg(F.sum("n"), *sums).collect():
        entries[position, entry] = [x // n for x in total]
    return Codebooks(entries)


def learn_codebooks(vectors: DataFrame, positions: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks:
    """Codebooks for ``vectors`` (:func:`usable_vectors`, at least one) after ``rounds`` of Lloyd's method.

    Only the codebooks, of ``positions`` times ``entries`` parts, ever reach the driver.
    """
    books = first_entries(vectors, entries, scale, positions)
    salts = -(-vectors.count() // OWNER_MEMBERS)
    members = _to_owners(_parts_with_owner(vectors, books, scale), salts)
    for left in range(rounds - 1, -1, -1):
        if left:
            members = stored(members, "resident-parts")
        books = _mean_entries(members, books)
        if left:
            now = members.withColumn("now", _nearest_now(books))
            stay = now.where("now = entry").drop("now")
            move = now.where("now != entry").select("position", F.col("now").alias("entry"), "part", "n")
            members = stay.unionByName(_to_owners(move, salts))
    return books


def encode(vectors: DataFrame, books: Codebooks, scale: int = 256) -> DataFrame:
    """vec_id, label, ``code`` (two hex digits for each position) and ``error``.

    ``error`` is the squared distance between the vector's whole numbers and the entries.
    """
    positions = len(books.entries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = whole_numbers(batch.column("embedding"), scale, positions)
            found = [books.nearest(position, numbers[:, position]) for position in range(positions)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes]), pa.array(error)],
                ["vec_id", "label", "code", "error"],
            )

    kinds = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    return vectors.select("vec_id", "embedding", "label").mapInArrow(run, schema)


def compress(vectors: DataFrame, positions: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """Learn codebooks from ``vectors`` (:func:`usable_vectors`) and encode all of them.

    Returns what :func:`encode` does and ``codebooks_sha256``. Fewer vectors than ``entries``
    give smaller codebooks; without vectors the result is empty. The length of a vector must
    be a multiple of ``positions``, and ``entries`` at most 256.
    """
    books = Codebooks(np.zeros((positions, 0, 0), np.int64))
    if not vectors.isEmpty():
        books = learn_codebooks(vectors, positions, entries, rounds, scale)
    return encode(vectors, books, scale).withColumn("codebooks_sha256", F.lit(books.digest()))
