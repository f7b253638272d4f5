"""Secrets in texts, found by rules that are tried only where an index of trigrams allows a match.

From each rule's regular expression follows which runs of three characters every match must
hold. An inverted index over those trigrams lists the documents that have them; intersecting
the lists leaves each rule's candidates, and only there is the expression itself tried. Rules
whose matches need no fixed trigram are tried on every text. The index covers the trigrams
that the rules ask for, without regard to case.

Everything from the text on is made of column expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts that one stretch of an expression may stand for before it is left out of the index.
MAX_TEXTS = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``pattern`` uses what Java's and Python's regular expressions share and never matches
    nothing. Matches that are too short still take up their characters.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    # formats that services document for their own credentials
    SecretRule("private-key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("code-host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web-token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

# All clauses hold; a clause holds if one of its sets of trigrams is there.
TrigramQuery = list[set[frozenset[str]]]


def _texts(node) -> set[str] | None:
    """All texts, in lower case, that a piece of an expression stands for; None if they are many."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(item[0]) == "LITERAL" for item in value):
        return {chr(item[1]).lower() for item in value}
    if kind == "SUBPATTERN":
        return _texts_of_all(value[3])
    if kind == "BRANCH":
        found = [_texts_of_all(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind == "MAX_REPEAT" and value[1] <= 5:
        once = _texts_of_all(value[2])
        if once is not None and len(once) ** value[1] <= MAX_TEXTS:
            return {"".join(texts) for n in range(value[0], value[1] + 1) for texts in product(once, repeat=n)}
    return None


def _texts_of_all(nodes: Iterable) -> set[str] | None:
    found = {""}
    for node in nodes:
        following = _texts(node)
        if following is None or len(found) * len(following) > MAX_TEXTS:
            return None
        found = {a + b for a in found for b in following}
    return found


def trigram_query(pattern: str) -> TrigramQuery:
    """The trigrams that a text must hold for ``pattern`` to match; empty if none is sure."""
    query, stretch = [], {""}

    def close() -> None:
        if min(map(len, stretch)) >= 3:
            sets = {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in stretch}
            query.append({one for one in sets if not any(other < one for other in sets)})

    for node in parser.parse(pattern):
        following = _texts(node)
        if following is not None and len(stretch) * len(following) <= MAX_TEXTS:
            stretch = {a + b for a in stretch for b in following}
        else:
            close()
            stretch = following or {""}
    close()
    return query


def trigram_postings(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """(trigram, doc_id) for each of ``trigrams`` that a document's text holds in any case."""
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in sorted(trigrams)]))
    return folded.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(postings: DataFrame, queries: dict[str, TrigramQuery]) -> DataFrame:
    """doc_id and the ``kinds`` whose query the document's trigrams meet, if any."""
    trigrams = sorted({t for query in queries.values() for clause in query for one in clause for t in one})
    name = {t: f"t{i}" for i, t in enumerate(trigrams)}
    held = postings.groupBy("doc_id").agg(*[F.bool_or(F.col("trigram") == t).alias(name[t]) for t in trigrams])

    def met(query: TrigramQuery) -> Column:
        clauses = [[reduce(and_, [F.col(name[t]) for t in sorted(one)]) for one in clause] for clause in query]
        return reduce(and_, [reduce(or_, clause) for clause in clauses])

    kinds = F.array_compact(F.array(*[F.when(met(query), F.lit(kind)) for kind, query in queries.items()]))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Every match of ``rule`` as (start, order, kind, end), counted in characters, end excluded."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = F.transform(matches, lambda m, i: F.struct(F.char_length(F.get(between, i)).alias("gap"), F.char_length(m).alias("length"), F.lit(True).alias("long")))
    if rule.least:
        measured = F.zip_with(
            F.arrays_zip(between.alias("gap"), matches.alias("match")),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)),
            lambda m, part: F.struct(
                F.char_length(m["gap"]).alias("gap"), F.char_length(m["match"]).alias("length"), (F.char_length(part) >= rule.least).alias("long")
            ),
        )

    def span(start: Column, length: Column) -> Column:
        return F.struct(
            start.cast("long").alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), (start + length).cast("long").alias("end")
        )

    nothing = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint>>")
    return F.aggregate(
        measured,
        F.struct(F.lit(0).alias("at"), nothing.alias("spans")),
        lambda so_far, m: F.struct(
            (so_far["at"] + m["gap"] + m["length"]).alias("at"),
            F.when(m["long"], F.concat(so_far["spans"], F.array(span(so_far["at"] + m["gap"], m["length"]))))
            .otherwise(so_far["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """doc_id and ``secrets`` of every row of ``docs`` (doc_id, text): an array of (start, order, kind, end).

    Secrets are ordered by their start, then by the order of ``rules``; different rules may
    mark the same characters. A null or empty text has none. Rows with a null doc_id are
    not in the index, so every rule is tried on them; repeated rows are all returned.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    indexed = docs
    if queries:
        trigrams = {t for query in queries.values() for clause in query for one in clause for t in one}
        found = candidates(trigram_postings(docs.where("doc_id IS NOT NULL"), trigrams), queries)
        # always a merge join: the candidates grow with the documents
        indexed = docs.join(found.hint("merge"), "doc_id", "left")
    none = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint>>")
    parts = []
    for order, rule in enumerate(rules):
        possible = F.rlike("text", F.lit(rule.pattern))
        if rule.kind in queries:
            possible = (F.col("doc_id").isNull() | F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))) & possible
        parts.append(F.when(possible, spans(F.col("text"), rule, order)).otherwise(none))
    return indexed.select("doc_id", F.array_sort(F.concat(*parts)).alias("secrets"))
