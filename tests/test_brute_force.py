"""Tag parsing and merges against plain-Python versions, on generated dirty inputs."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagsmith.functions.tagsets import parse_tag_text
from tagsmith.operators.profiles import merge_store
from tagsmith.schemas import PROFILE_STORE

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

# token alphabet made up for the test: ids, padding, separators, junk and overlong numbers
TOKENS = st.sampled_from(["1", "5", "05", "24", "999", " 7 ", "", " ", "vip", "x1", "+5", "1 2", "99999999999999999999"])
TEXTS = st.one_of(st.none(), st.lists(TOKENS, max_size=6).map(lambda parts: ",".join(parts)))


def parse_by_hand(text):
    if text is None:
        return None, True
    tokens = [t.strip(" ") for t in text.split(",")]
    tokens = [t for t in tokens if t != ""]
    if any(not re.fullmatch(r"[0-9]+", t) or int(t) >= 2**63 for t in tokens):
        return None, False
    ids = sorted({int(t) for t in tokens})
    return (ids or None), True


@SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_parsing_matches_a_hand_parser(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    ids, valid = parse_tag_text(F.col("t"))
    got = [(r["ids"], r["valid"]) for r in df.select("i", ids.alias("ids"), valid.alias("valid")).orderBy("i").collect()]
    assert got == [parse_by_hand(t) for t in texts]


def merge_by_hand(stored, assignments, policy, family):
    new = {}
    for user, tag in assignments:
        new.setdefault(user, set())
        if tag is not None:
            new[user].add(tag)
    out = {}
    users = set(stored) | set(new)
    for u in users:
        text = stored.get(u)
        ids, valid = parse_by_hand(text)
        ids = set(ids or [])
        present = u in stored
        if policy == "accumulate":
            touched, blocked, merged = u in new, present and not valid, ids | new.get(u, set())
        elif policy == "overwrite":
            touched, blocked, merged = bool(new.get(u)), False, new.get(u, set())
        else:
            touched = u in new or bool(ids & family)
            blocked, merged = present and not valid, (ids - family) | new.get(u, set())
        if touched and not blocked:
            out[u] = ",".join(str(i) for i in sorted(merged)) or None
        elif present:
            out[u] = text
    return out


USERS = st.integers(min_value=1, max_value=12)
TAGS = st.one_of(st.none(), st.sampled_from([5, 6, 24, 25, 26, 30]))


@SETTINGS
@given(
    st.dictionaries(USERS, TEXTS, max_size=10),
    st.lists(st.tuples(USERS, TAGS), max_size=25),
    st.sampled_from(["accumulate", "overwrite", "replace_family"]),
)
def test_merges_match_a_hand_merge(spark, stored, assignments, policy):
    family = {24, 25, 26}
    stored_df = spark.createDataFrame([(u, t, None) for u, t in stored.items()], PROFILE_STORE)
    assign_df = spark.createDataFrame(assignments, "user_id bigint, tag_id bigint")
    merged = merge_store(stored_df, assign_df, policy, sorted(family) if policy == "replace_family" else None)
    got = {r["user_id"]: r["tags_id"] for r in merged.collect()}
    assert got == merge_by_hand(stored, assignments, policy, family)


def problems_by_hand(text, level5, parent):
    if text is None:
        return {"empty_profile"}
    tokens = [t.strip(" ") for t in text.split(",")]
    found = set()
    if all(t == "" for t in tokens):
        found.add("empty_profile")
    if any(t == "" for t in tokens):
        found.add("blank_token")
    ints = []
    for t in tokens:
        if t == "":
            continue
        if re.fullmatch(r"[0-9]+", t) and int(t) < 2**63:
            ints.append(int(t))
        else:
            found.add("non_integer_token")
    if len(ints) != len(set(ints)):
        found.add("repeated_tag")
    if any(i not in level5 for i in ints):
        found.add("unknown_tag")
    families = [parent[i] for i in set(ints) if parent.get(i) in (4, 7, 23, 29, 61, 65)]
    if len(families) != len(set(families)):
        found.add("multiple_in_family")
    return found
