"""Near-duplicate documents by set sketches of their word shingles.

A document is the set of its sequences of five words. Its sketch has registers that hold,
on an exponential scale, the truncated minimum of one exponentially distributed hash over
the set; the sketch of a union is the register-wise maximum of the sketches, and two sets
agree in a register about as often as they overlap. Documents that agree in a whole band
of registers become candidates. The likelihood of the registers, given both set sizes,
estimates each candidate pair's overlap; pairs that may reach the threshold are confirmed
on the full sets.

Large groups of copies are never paired off: documents with equal sets count once, and the
members of a band's bucket are compared with two members of it only, which settles a bucket
of up to three. Documents of buckets that still span several groups are dealt anew by
longer, randomly drawn bands, which put the most alike together, as long as that joins many
of them. What is then still unsettled goes through an exact join, which misses no link: two
sets that overlap enough share one of their rarest shingles, so only documents that do are
compared.

Few documents share a band with others. Their sketches and full sets are set aside once, so
that later steps neither read the texts nor move the other documents' sketches again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.llm.textbatch import find_words, gram_hashes, hash_spans, mix, text_slices, utf8
from tagsmith.operators.components import components
from tagsmith.session import stored

SHINGLE_WORDS = 5
# Documents with the same shingle that one task compares with as many others.
BLOCK_DOCUMENTS = 2000
# Unsettled documents are dealt again while that gives a link for one in so many of them.
DOCUMENTS_A_LINK = 20


@dataclass(frozen=True)
class SketchSettings:
    """Bands of registers, the registers' scale, and how candidates are narrowed down.

    ``slack`` is how far an estimate may lie below the threshold: five standard
    deviations of the estimate. ``long_bands`` of ``long_registers`` each are drawn anew
    whenever unsettled documents are dealt again; a pair with overlap 0.85 shares none of
    them once in a million times.
    """

    bands: int = 24
    band_registers: int = 6
    base: float = 1.02
    slack: float = 0.16
    long_bands: int = 128
    long_registers: int = 14

    @classmethod
    def at(cls, percent: int) -> SketchSettings:
        """As many bands as it takes for a pair that overlaps by ``percent`` to share none once in 80,000 times."""
        same = (percent / 100) ** cls.band_registers
        return cls(bands=max(1, math.ceil(-math.log(80_000) / math.log1p(-same)))) if 0 < same < 1 else cls()


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending.

    A-Z count as a-z. A text with fewer than five words is one shingle; one without words
    has an empty set.
    """
    data, offsets = utf8(texts)
    words = find_words(data, offsets)
    hashes = hash_spans(data, words.start, words.end, fold_case=True)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        yield np.unique(gram_hashes(hashes[a:b], max(1, min(SHINGLE_WORDS, b - a))))


class SetSketcher:
    """Sketches of sets of 64-bit hashes."""

    def __init__(self, settings: SketchSettings):
        count = settings.bands * settings.band_registers
        random = np.random.default_rng(2021)
        self._factors = (random.integers(0, 1 << 31, count, np.uint32) << np.uint32(1) | np.uint32(1))[:, None]
        self._shifts = random.integers(0, 1 << 32, count, np.uint32)[:, None]
        self._scale = 1 / np.log(settings.base)
        self._settings = settings
        self._salts = mix(np.arange(1, settings.bands + 1, dtype=np.uint64))

    def registers(self, hashes: np.ndarray) -> np.ndarray:
        """``floor(1 - log_base(x))`` of each register's least exponential value ``x``.

        The exponential values are a monotone function of uniform ones, so the minimum is
        taken over those. Registers lie between 0 and the largest 16-bit number.
        """
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self._factors), 0xFFFFFFFF, np.uint32)
        for i in range(0, len(short), 4096):
            least = np.minimum(least, (short[None, i : i + 4096] * self._factors + self._shifts).min(axis=1))
        x = -np.log1p(-(least + 0.5) / 2.0**32)
        return np.clip(np.floor(1 - np.log(x) * self._scale), 0, 0xFFFF).astype(np.uint16)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """One 64-bit key per band; equal if the band's registers are."""
        bands = registers.reshape(self._settings.bands, -1).astype(np.uint64)
        key = self._salts.copy()
        for column in bands.T:
            key = mix(key ^ column)
        return key.view(np.int64)


def estimate_overlap(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, base: float) -> np.ndarray:
    """Most likely Jaccard similarity of each pair, from registers (rows) and set sizes.

    Tries similarities on a grid: the chances that a register of one set is above, below
    or equal to the other's follow from the similarity and the sizes.
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    u = size_a / (size_a + size_b)
    v = 1 - u
    best, likeliest = np.full(len(a), -np.inf), np.zeros(len(a))
    for j in np.linspace(0, 1, 201):
        part = [np.clip(x - y * j, 0, 1) for x, y in ((u, v), (v, u))]
        p, q = (np.maximum(-np.log1p(-x * (base - 1) / base) / np.log(base), 1e-9) for x in part)
        value = above * np.log(p) + below * np.log(q) + equal * np.log(np.maximum(1 - p - q, 1e-9))
        possible = j <= np.minimum(u, v) / np.maximum(u, v) + 1e-9
        better = possible & (value > best)
        best[better], likeliest[better] = value[better], j
    return likeliest


def sketch_documents(docs: DataFrame, settings: SketchSettings) -> DataFrame:
    """doc_id, set size, two 64-bit sums that identify the set, registers and band keys."""
    source = docs.select("doc_id", "text")
    names = ["doc_id", "n_shingles", "set_a", "set_b", "registers", "keys"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = SetSketcher(settings)
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for found in shingle_sets(part.column("text")):
                    registers = sketcher.registers(found)
                    sums = found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)
                    keys = sketcher.band_keys(registers) if len(found) else np.zeros(0, np.int64)
                    rows.append((len(found), *(int(np.int64(x.view(np.int64))) for x in sums), registers.tobytes(), keys))
                columns = [pa.array(list(column)) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names)

    schema = "doc_id long, n_shingles long, set_a long, set_b long, registers binary, keys array<long>"
    return source.mapInArrow(run, schema)


def _long_bands(documents: DataFrame, settings: SketchSettings, draw: int) -> DataFrame:
    """``documents`` (node, component, registers) as node, component, key: a row for each long band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = settings.bands * settings.band_registers
        random = np.random.default_rng(draw)
        drawn = np.stack([random.choice(count, settings.long_registers, replace=False) for _ in range(settings.long_bands)])
        salts = mix(np.arange(settings.long_bands, dtype=np.uint64))
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                registers = np.frombuffer(b"".join(part.column("registers").to_pylist()), np.uint16).reshape(-1, count)
                key = np.tile(salts, (part.num_rows, 1))
                for column in drawn.T:
                    key = mix(key ^ registers[:, column].astype(np.uint64))
                rows = pa.array(np.repeat(np.arange(part.num_rows), settings.long_bands))
                columns = [part.column(name).take(rows) for name in ("node", "component")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(key.view(np.int64).ravel())], ["node", "component", "key"])

    return documents.select("node", "component", "registers").mapInArrow(run, "node long, component long, key long")


def _with_ends(placed: DataFrame, document: str | Column) -> DataFrame:
    """``placed`` with the least (``first``) and the greatest (``last``) ``document`` of each row's key."""
    of_key = Window.partitionBy("key")
    return placed.withColumns({"first": F.min(document).over(of_key), "last": F.max(document).over(of_key)})


def _pairs_with_ends(placed: DataFrame, order: Column) -> DataFrame:
    """Pairs (a, b) of each key's documents with its first and last one by ``order``.

    ``placed`` has key, node and component; pairs within a component are left out.
    """
    ends = _with_ends(placed, F.struct(order.alias("order"), "node", "component"))
    met = ends.select("node", "component", F.explode(F.array("first", "last")).alias("end")).where("component != end.component")
    return met.select(F.least("node", "end.node").alias("a"), F.greatest("node", "end.node").alias("b")).distinct()


def _possible(pairs: DataFrame, sketches: DataFrame, threshold: float, settings: SketchSettings) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sizes and registers allow the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (
                    np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                    for name in ("registers_a", "registers_b")
                )
                sizes = (batch.column(name).to_numpy().astype(float) for name in ("size_a", "size_b"))
                likely = estimate_overlap(a, b, *sizes, settings.base) >= threshold - settings.slack
                yield batch.select(["a", "b"]).filter(pa.array(likely))

    def side(name: str) -> DataFrame:
        return sketches.select(
            F.col("doc_id").alias(name),
            F.col("n_shingles").alias(f"size_{name}"),
            F.col("registers").alias(f"registers_{name}"),
        )

    sized = pairs.join(side("a"), "a").join(side("b"), "b")
    close = F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-6
    return sized.where(close).mapInArrow(run, "a long, b long")


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and all ``shingles`` of the documents in ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = pa.array([x.view(np.int64) for x in shingle_sets(part.column("text"))], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], ["doc_id", "shingles"])

    sets = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(run, "doc_id long, shingles array<long>")
    return stored(sets, "shingle-sets")


def _pairs_by_rare_shingles(unsettled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every pair (a, b) of documents of different components that can overlap by ``percent``.

    ``unsettled`` has node and component, ``sets`` their doc_id and shingles. With the shingles
    of each set ordered from rare to frequent, two sets that share ``k`` shingles have one in
    common before the last ``k - 1`` of either. The least ``k`` follows from the sizes: for a set and any smaller one (``probe``),
    and for a set and any larger one (``index``), whose part is shorter. Documents with a
    frequent shingle are compared in blocks, each pair of blocks under a key of its own.
    """
    sets = sets.join(unsettled.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    held = sets.select(F.col("doc_id").alias("node"), F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = held.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("holders > 1")
    of_node = Window.partitionBy("node")
    # shingles that no other set has come first and match nothing
    place = F.col("n") - F.count(F.lit(1)).over(of_node) + F.row_number().over(of_node.orderBy("holders", "shingle"))
    placed = shared.withColumn("place", place)
    placed = placed.where(f"place <= n - ({percent} * n + 99) div 100 + 1").join(unsettled, "node")
    placed = stored(placed.withColumn("blocks", F.expr(f"(holders - 1) div {BLOCK_DOCUMENTS}")), "rare-shingles")

    def side(name: str, own: str, other: str) -> DataFrame:
        columns = [F.col(c).alias(f"{name}_{c}") for c in ("node", "component", "n", "place")]
        block = F.pmod(F.xxhash64("node"), F.col("blocks") + 1).alias(own)
        return placed.select("shingle", block, F.explode(F.sequence(F.lit(0).cast("long"), "blocks")).alias(other), *columns)

    probe = side("probe", "row", "column")
    index = side("index", "column", "row").where(f"index_place <= index_n - (2 * {percent} * index_n + 99 + {percent}) div (100 + {percent}) + 1")
    fits = F.expr(
        f"""probe_component != index_component
        AND (index_n < probe_n OR index_n = probe_n AND index_node < probe_node)
        AND 100 * index_n >= {percent} * probe_n
        AND (100 + {percent}) * (1 + least(probe_n - probe_place, index_n - index_place)) >= {percent} * (probe_n + index_n)"""
    )
    met = probe.alias("p").join(
        index.alias("i"), F.expr("p.shingle = i.shingle AND p.row = i.row AND p.column = i.column") & fits
    )
    return met.select(F.least("probe_node", "index_node").alias("a"), F.greatest("probe_node", "index_node").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle ``sets`` overlap enough."""
    sets = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi")
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 80, settings: SketchSettings | None = None) -> DataFrame:
    """Link documents whose shingle sets overlap by ``percent`` or more of their union.

    ``docs`` has doc_id (unique integers) and text; a row with a null doc_id is linked with
    nothing, and its ``component_id`` and ``kept`` are null. Returns for every row doc_id,
    ``n_shingles``, ``component_id`` (the least doc_id reachable over links, itself
    included) and ``kept`` (doc_id = component_id). Documents without words are linked
    with nothing.
    """
    settings = settings or SketchSettings.at(percent)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stored(sketch_documents(docs, settings), "sketches")
    identity = ["n_shingles", "set_a", "set_b"]
    full = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = stored(full.groupBy(*identity).agg(F.min("doc_id").alias("first")), "distinct-sets")
    distinct = full.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    in_bands = distinct.select(F.col("doc_id").alias("node"), F.explode("keys").alias("key"))
    members = stored(_with_ends(in_bands, "node").where("first < last"), "band-members")
    ids = stored(members.select(F.col("node").alias("doc_id")).distinct(), "member-ids")
    sketches = stored(sketched.select("doc_id", "n_shingles", "registers").join(ids, "doc_id", "left_semi"), "member-sketches")
    sets = _full_sets(docs, ids)

    def linked(pairs: DataFrame) -> DataFrame:
        """The links (a, b) between components that ``pairs`` of documents give."""
        possible = stored(_possible(pairs, sketches, percent / 100, settings), "possible-pairs")
        links = _confirmed(possible, sets, percent)
        for end in ("a", "b"):
            links = links.join(joined.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end)
        return stored(links.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct(), "component-links")

    def united(links: DataFrame) -> DataFrame:
        """``joined`` with the linked components made one."""
        merged = components(links).select(F.col("node").alias("component"), F.col("component").alias("into"))
        found = joined.join(merged, "component", "left")
        return stored(found.select("node", F.coalesce("into", "component").alias("component")), "components")

    joined = ids.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))
    met = members.select("node", F.explode(F.array("first", "last")).alias("end")).where("node != end")
    links = linked(met.select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).distinct())
    # a bucket's first and last document have now met all others of it
    inner = members.where("node != first AND node != last").select("key", "node")
    registers = sketches.select(F.col("doc_id").alias("node"), "registers")
    draw, found, dealt = 0, links.count(), 0
    while True:
        if found:
            joined = united(links)
        spans = _with_ends(inner.join(joined, "node"), "component")
        unsettled = stored(spans.where("first < last").select("node", "component").distinct(), "unsettled")
        if draw and DOCUMENTS_A_LINK * found <= dealt:
            break
        draw += 1
        placed = _long_bands(unsettled.join(registers, "node"), settings, draw)
        links = linked(_pairs_with_ends(placed, F.xxhash64("node", F.lit(draw))))
        found, dealt = links.count(), unsettled.count()
    links = linked(_pairs_by_rare_shingles(unsettled, sets, percent))
    if not links.isEmpty():
        joined = united(links)

    reached = firsts.join(joined.withColumnRenamed("node", "first"), "first", "left").select(
        *identity, F.coalesce("component", "first").alias("component_id")
    )
    return (
        sketched.select("doc_id", *identity)
        .join(reached, identity, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
