"""Reference SQL, in the DuckDB dialect, stating what the jobs return.

The tables are visible as views under their own names. Each constant is named for what it computes; ``ORACLES`` maps the job
names to them. The SQL is written independently of the Spark plans (windows where the
plans use aggregates, joins where they use unions) so that agreement means something.
Jobs whose result SQL cannot state (writes read back with a fresh store, approximations,
failures) have no entry.
"""

from __future__ import annotations

RUN_DATE = "DATE '2022-12-21'"

# ---------------------------------------------------------------- reusable fragments

_BIRTH_KEY = "replace(substring(birthday, 1, 10), '-', '')"

_RANGE_RE = r"'^\s*([0-9]+)\s*-\s*([0-9]+)\s*$'"


def _exact(family: int, field: str) -> str:
    return f"""
    SELECT m.id AS user_id, r.id AS tag_id
    FROM members m
    LEFT JOIN (SELECT id, rule FROM tag_catalog WHERE pid = {family}) r ON m.{field} = r.rule"""


_AGE = """
    SELECT k.id AS user_id, b.id AS tag_id
    FROM (SELECT id, """ + _BIRTH_KEY + """ AS bkey FROM members WHERE birthday IS NOT NULL) k
    JOIN (SELECT id, split_part(rule, '-', 1) AS lo, split_part(rule, '-', 2) AS hi
          FROM tag_catalog WHERE pid = 14 AND len(string_split(rule, '-')) = 2) b
      ON k.bkey >= b.lo AND k.bkey <= b.hi"""

_DAYS = f"""
    SELECT memberid,
           {RUN_DATE} - (DATE '1970-01-01' + CAST(floor(latest / 86400) AS INTEGER)) AS days
    FROM (SELECT memberid, max(finishtime) AS latest FROM shop_orders
          WHERE memberid IS NOT NULL GROUP BY memberid) t
    WHERE latest IS NOT NULL"""

_RECENCY = f"""
    SELECT d.memberid AS user_id, b.id AS tag_id
    FROM ({_DAYS}) d
    JOIN (SELECT id,
                 TRY_CAST(regexp_extract(rule, {_RANGE_RE}, 1) AS BIGINT) AS lo,
                 TRY_CAST(regexp_extract(rule, {_RANGE_RE}, 2) AS BIGINT) AS hi
          FROM tag_catalog WHERE pid = 23 AND regexp_matches(rule, {_RANGE_RE})) b
      ON d.days BETWEEN b.lo AND b.hi AND b.lo <= b.hi"""

_COUNTS = """
    SELECT memberid, paymentcode, count(paymentcode) AS paycount
    FROM shop_orders WHERE memberid IS NOT NULL GROUP BY memberid, paymentcode"""

_RANKED = f"""
    SELECT memberid, paymentcode, paycount,
           CAST(row_number() OVER (PARTITION BY memberid
                                   ORDER BY paycount DESC, paymentcode ASC NULLS LAST) AS INTEGER) AS rn
    FROM ({_COUNTS}) c"""

_TOP = f"SELECT memberid, paymentcode, paycount FROM ({_RANKED}) r WHERE rn = 1"

_PAYMENT = f"""
    SELECT t.memberid AS user_id, r.id AS tag_id
    FROM ({_TOP}) t
    LEFT JOIN (SELECT id, rule FROM tag_catalog WHERE pid = 29) r ON t.paymentcode = r.rule"""

_ALL_ASSIGNMENTS = f"""
    SELECT 4 AS family_id, * FROM ({_exact(4, "gender")})
    UNION ALL SELECT 7, * FROM ({_exact(7, "job")})
    UNION ALL SELECT 61, * FROM ({_exact(61, "politicalface")})
    UNION ALL SELECT 65, * FROM ({_exact(65, "marriage")})
    UNION ALL SELECT 14, * FROM ({_AGE})
    UNION ALL SELECT 23, * FROM ({_RECENCY})
    UNION ALL SELECT 29, * FROM ({_PAYMENT})"""

# Stored profiles parsed: tokens trimmed and non-blank, validity, ids (null when none or invalid).
_PARSED = """
    SELECT user_id, tags_id, updated_at, valid,
           CASE WHEN valid AND len(toks) > 0
                THEN list_sort(list_distinct(list_transform(toks, lambda x: CAST(x AS BIGINT)))) END AS ids
    FROM (SELECT *, coalesce(list_bool_and(list_transform(toks, lambda x: regexp_full_match(x, '[0-9]+'))), true) AS valid
          FROM (SELECT user_id, tags_id, updated_at,
                       list_filter(list_transform(string_split(tags_id, ','), lambda x: trim(x)), lambda x: x <> '') AS toks
                FROM profile_store) p) q"""


def _canon(expr: str) -> str:
    return f"CASE WHEN len({expr}) > 0 THEN array_to_string(list_sort(list_distinct({expr})), ',') END"


def _new_sets(assignments: str) -> str:
    return f"""
    SELECT user_id, coalesce(list(tag_id) FILTER (WHERE tag_id IS NOT NULL), []) AS nt
    FROM ({assignments}) a WHERE user_id IS NOT NULL GROUP BY user_id"""


def _accumulate_store(assignments: str, stored: str = _PARSED) -> str:
    """The whole store after an accumulate merge of ``assignments`` (user_id, tag_id)."""
    merged = _canon("list_concat(coalesce(s.ids, []), n.nt)")
    return f"""
    SELECT coalesce(s.user_id, n.user_id) AS user_id,
           CASE WHEN n.user_id IS NULL THEN s.tags_id
                WHEN s.user_id IS NOT NULL AND NOT s.valid THEN s.tags_id
                ELSE {merged} END AS tags_id
    FROM ({stored}) s FULL JOIN ({_new_sets(assignments)}) n ON s.user_id = n.user_id"""


_EMPTY_STORE = "SELECT * FROM (" + _PARSED + ") WHERE false"

# ---------------------------------------------------------------- catalog

CATALOG_ROWS = "SELECT * FROM tag_catalog"
FAMILY_14_SUBTREE = "SELECT id, pid, rule FROM tag_catalog WHERE id = 14 OR pid = 14"
FAMILY_DESCRIPTOR_RULES = "SELECT id AS family_id, rule FROM tag_catalog WHERE level = 4"
FAMILY_TAG_RULES = """
SELECT c.pid AS family_id, c.id AS tag_id, c.rule
FROM tag_catalog c JOIN tag_catalog f ON c.pid = f.id AND f.level = 4"""

RANGE_RULE_BOUNDS = f"""
SELECT family_id, tag_id, CASE WHEN ok THEN lo END AS low, CASE WHEN ok THEN hi END AS high, ok AS valid
FROM (SELECT pid AS family_id, id AS tag_id, lo, hi,
             coalesce(regexp_matches(rule, {_RANGE_RE}) AND lo <= hi, false) AS ok
      FROM (SELECT pid, id, rule,
                   TRY_CAST(regexp_extract(rule, {_RANGE_RE}, 1) AS BIGINT) AS lo,
                   TRY_CAST(regexp_extract(rule, {_RANGE_RE}, 2) AS BIGINT) AS hi
            FROM tag_catalog WHERE pid IN (14, 23, 70)) r) v"""

CATALOG_PROBLEMS = f"""
WITH ranges AS (
  SELECT id, pid,
         TRY_CAST(regexp_extract(rule, {_RANGE_RE}, 1) AS BIGINT) AS lo,
         TRY_CAST(regexp_extract(rule, {_RANGE_RE}, 2) AS BIGINT) AS hi,
         coalesce(regexp_matches(rule, {_RANGE_RE}), false) AS shaped
  FROM tag_catalog WHERE pid IN (14, 23, 70)),
valid_ranges AS (SELECT * FROM ranges WHERE shaped AND lo <= hi),
pieces AS (
  SELECT id, unnest(string_split(rule, '##')) AS piece FROM tag_catalog WHERE level = 4 AND rule IS NOT NULL),
keys AS (
  SELECT id, bool_and(strpos(piece, '=') > 0) AS all_eq,
         count(*) AS n, count(DISTINCT split_part(piece, '=', 1)) AS n_distinct,
         count(*) FILTER (WHERE split_part(piece, '=', 1) IN ('inType','esNodes','esIndex','esType','selectFields')) AS n_known
  FROM pieces GROUP BY id)
SELECT id, 'bad_descriptor' AS problem FROM tag_catalog f
WHERE level = 4 AND (rule IS NULL OR id NOT IN (
  SELECT id FROM keys WHERE all_eq AND n = 5 AND n_distinct = 5 AND n_known = 5))
UNION SELECT id, 'bad_range' FROM ranges WHERE NOT (shaped AND coalesce(lo <= hi, false))
UNION SELECT a.id, 'overlapping_range' FROM valid_ranges a JOIN valid_ranges b
  ON a.pid = b.pid AND a.id <> b.id AND a.lo <= b.hi AND b.lo <= a.hi
UNION SELECT a.id, 'repeated_rule' FROM tag_catalog a JOIN tag_catalog b
  ON a.pid = b.pid AND a.id <> b.id AND a.rule = b.rule
UNION SELECT id, 'no_rule' FROM tag_catalog WHERE level = 5 AND rule IS NULL
UNION SELECT id, 'orphan' FROM tag_catalog WHERE pid IS NOT NULL AND pid NOT IN (SELECT id FROM tag_catalog)"""

# ---------------------------------------------------------------- sources and features

MEMBER_ROWS = "SELECT * FROM members"
ORDER_ROWS = "SELECT * FROM shop_orders"
PAYMENT_SOURCE_FIELDS = "SELECT memberid, paymentcode FROM shop_orders"
LATEST_FINISH_PER_MEMBER = """
SELECT memberid, max(finishtime) AS latest_finishtime FROM shop_orders
WHERE memberid IS NOT NULL GROUP BY memberid"""
DAYS_SINCE_LATEST_FINISH = f"""
SELECT memberid, last_date, CAST({RUN_DATE} - last_date AS INTEGER) AS days
FROM (SELECT memberid, DATE '1970-01-01' + CAST(floor(max(finishtime) / 86400) AS INTEGER) AS last_date
      FROM shop_orders WHERE memberid IS NOT NULL GROUP BY memberid) t"""
PAYMENT_CODE_COUNTS = _COUNTS
PAYMENT_CODE_RANKS = _RANKED
TOP_PAYMENT_CODE = _TOP
BIRTH_KEYS = f"SELECT id AS user_id, {_BIRTH_KEY} AS birth_key FROM members"
FINISH_TEXT_UTC = """
SELECT id, finishtime,
       strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(finishtime), '%Y-%m-%d %H:%M:%S') AS finish_text
FROM shop_orders"""
LATEST_ORDER_VERSIONS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC) AS rn FROM shop_orders) v
WHERE rn = 1"""
ORDER_PROBLEMS = f"""
SELECT DISTINCT id, modified, reason FROM (
  SELECT id, modified, 'no_member' AS reason FROM shop_orders WHERE memberid IS NULL
  UNION ALL
  SELECT id, modified, 'bad_finishtime' FROM shop_orders
  WHERE finishtime <= 0 OR finishtime >= epoch({RUN_DATE}::TIMESTAMP)
  UNION ALL
  SELECT id, modified, 'unknown_payment' FROM shop_orders
  WHERE paymentcode IS NULL OR paymentcode NOT IN (SELECT rule FROM tag_catalog WHERE pid = 29 AND rule IS NOT NULL)) r"""

# ---------------------------------------------------------------- assignments

GENDER_ASSIGNMENTS = _exact(4, "gender")
OCCUPATION_ASSIGNMENTS = _exact(7, "job")
MARITAL_ASSIGNMENTS = _exact(65, "marriage")
POLITICAL_ASSIGNMENTS = _exact(61, "politicalface")
AGE_BAND_ASSIGNMENTS = _AGE
RECENCY_ASSIGNMENTS = _RECENCY
PAYMENT_ASSIGNMENTS = _PAYMENT
ALL_FAMILY_ASSIGNMENTS = _ALL_ASSIGNMENTS

# ---------------------------------------------------------------- profiles

PARSED_PROFILES = "SELECT user_id, ids AS tag_ids, valid FROM (" + _PARSED + ") p"
NORMALIZED_PROFILES = "SELECT user_id, CASE WHEN valid THEN " + _canon("ids") + " ELSE tags_id END AS tags_id FROM (" + _PARSED + ") p"
GENDER_STAND_IN_UPSERT = """
WITH u AS (SELECT id AS user_id, CASE WHEN gender = '1' THEN '5' WHEN gender = '2' THEN '6' END AS tags_id FROM members)
SELECT user_id, tags_id FROM u
UNION ALL SELECT user_id, tags_id FROM profile_store WHERE user_id NOT IN (SELECT user_id FROM u)"""
RECENCY_ACCUMULATED = f"""
SELECT n.user_id, {_canon("list_concat(coalesce(s.ids, []), n.nt)")} AS tags_id
FROM ({_new_sets(_RECENCY)}) n LEFT JOIN ({_PARSED}) s ON s.user_id = n.user_id
WHERE len(n.nt) > 0 AND coalesce(s.valid, true)"""
RECENCY_OVERWRITTEN = f"SELECT user_id, {_canon('nt')} AS tags_id FROM ({_new_sets(_RECENCY)}) n WHERE len(nt) > 0"
RECENCY_FAMILY_REPLACED = f"""
WITH fam AS (SELECT list(id) AS ids FROM tag_catalog WHERE pid = 23),
s AS (SELECT * FROM ({_PARSED}) p),
n AS ({_new_sets(_RECENCY)})
SELECT coalesce(s.user_id, n.user_id) AS user_id,
       {_canon("list_concat(list_filter(coalesce(s.ids, []), lambda x: NOT list_contains(fam.ids, x)), coalesce(n.nt, []))")} AS tags_id
FROM s FULL JOIN n ON s.user_id = n.user_id, fam
WHERE coalesce(s.valid, true)
  AND (n.user_id IS NOT NULL OR len(list_filter(coalesce(s.ids, []), lambda x: list_contains(fam.ids, x))) > 0)"""

GENDER_RUN_STORE = _accumulate_store(_exact(4, "gender"))
OCCUPATION_RUN_STORE = _accumulate_store(_exact(7, "job"))
MARITAL_RUN_STORE = _accumulate_store(_exact(65, "marriage"))
POLITICAL_RUN_STORE = _accumulate_store(_exact(61, "politicalface"))
AGE_BAND_RUN_STORE = _accumulate_store(_AGE)
RECENCY_RUN_STORE = _accumulate_store(_RECENCY)
PAYMENT_RUN_STORE = _accumulate_store(_PAYMENT)
ALL_FAMILIES_RUN_STORE = _accumulate_store("SELECT user_id, tag_id FROM (" + _ALL_ASSIGNMENTS + ") a")
FIRST_RUN_STORE = _accumulate_store("SELECT user_id, tag_id FROM (" + _ALL_ASSIGNMENTS + ") a", _EMPTY_STORE)
AGE_BAND_OVERWRITE_STORE = f"""
WITH n AS ({_new_sets(_AGE)})
SELECT n.user_id, {_canon("n.nt")} AS tags_id FROM n WHERE len(n.nt) > 0
UNION ALL
SELECT user_id, tags_id FROM profile_store
WHERE user_id NOT IN (SELECT user_id FROM n WHERE len(nt) > 0)"""

# ---------------------------------------------------------------- reports

_VALID_TAGS = "SELECT user_id, unnest(ids) AS tag_id FROM (" + _PARSED + ") p WHERE valid AND ids IS NOT NULL"

FAMILY_CONFLICTS = f"""
SELECT t.user_id, c.pid AS family_id, list_sort(list(DISTINCT t.tag_id)) AS tag_ids
FROM ({_VALID_TAGS}) t JOIN tag_catalog c ON t.tag_id = c.id
WHERE c.pid IN (4, 7, 23, 29, 61, 65)
GROUP BY t.user_id, c.pid HAVING count(DISTINCT t.tag_id) > 1"""

TAG_AUDIENCES = f"""
SELECT t.tag_id, c.pid AS family_id, c.name AS tag_name, count(DISTINCT t.user_id) AS users
FROM ({_VALID_TAGS}) t LEFT JOIN tag_catalog c ON t.tag_id = c.id
GROUP BY t.tag_id, c.pid, c.name"""

ORPHAN_PROFILES = """
SELECT p.user_id, p.tags_id,
       EXISTS (SELECT 1 FROM shop_orders o WHERE o.memberid = p.user_id) AS has_orders
FROM profile_store p WHERE p.user_id NOT IN (SELECT id FROM members)"""

PROFILE_NAMES = f"""
SELECT p.user_id,
       (SELECT CASE WHEN count(c.name) > 0 THEN list(c.name ORDER BY c.id) END
        FROM unnest(coalesce(p.ids, [])) AS u(tag_id) JOIN tag_catalog c ON c.id = u.tag_id) AS tag_names
FROM ({_PARSED}) p WHERE p.valid"""

UNMATCHED_VALUES = f"""
WITH v AS (
  SELECT 4 AS family_id, gender AS value FROM members
  UNION ALL SELECT 7, job FROM members
  UNION ALL SELECT 61, politicalface FROM members
  UNION ALL SELECT 65, marriage FROM members
  UNION ALL SELECT 29, paymentcode FROM ({_TOP}) t)
SELECT family_id, value, count(*) AS users FROM v
WHERE NOT EXISTS (SELECT 1 FROM tag_catalog c WHERE c.pid = v.family_id AND c.rule = v.value)
GROUP BY family_id, value"""

FAMILY_COVERAGE = f"""
WITH a AS ({_ALL_ASSIGNMENTS}),
sizes AS (
  SELECT f AS family_id,
         CASE WHEN f IN (23, 29) THEN (SELECT count(DISTINCT memberid) FROM shop_orders)
              ELSE (SELECT count(*) FROM members) END AS users_in
  FROM unnest([4, 7, 14, 23, 29, 61, 65]) AS t(f)),
tagged AS (SELECT family_id, count(DISTINCT user_id) AS users_tagged FROM a WHERE tag_id IS NOT NULL GROUP BY family_id)
SELECT s.family_id, s.users_in, coalesce(t.users_tagged, 0) AS users_tagged,
       s.users_in - coalesce(t.users_tagged, 0) AS users_untagged
FROM sizes s LEFT JOIN tagged t ON s.family_id = t.family_id"""

RECENCY_CHANGES = f"""
WITH p AS ({_PARSED}),
fam AS (SELECT list(id) AS ids FROM tag_catalog WHERE pid = 23),
s AS (SELECT user_id, list_sort(list_filter(coalesce(p.ids, []), lambda x: list_contains(fam.ids, x))) AS st
      FROM p, fam WHERE valid),
n AS (SELECT user_id, list_sort(list(DISTINCT tag_id)) AS nt FROM ({_RECENCY}) r
      WHERE user_id NOT IN (SELECT user_id FROM p WHERE NOT valid) GROUP BY user_id)
SELECT coalesce(s.user_id, n.user_id) AS user_id,
       CASE WHEN len(coalesce(s.st, [])) > 0 THEN s.st END AS stored_tags,
       CASE WHEN len(coalesce(n.nt, [])) > 0 THEN n.nt END AS new_tags
FROM s FULL JOIN n ON s.user_id = n.user_id
WHERE coalesce(s.st, []) <> coalesce(n.nt, [])"""

STORED_PROFILE_PROBLEMS = """
WITH p AS (
  SELECT user_id, tags_id, list_transform(string_split(tags_id, ','), lambda x: trim(x)) AS raw FROM profile_store),
t AS (SELECT *, list_filter(raw, lambda x: x <> '') AS toks FROM p),
ints AS (
  SELECT user_id, TRY_CAST(tok AS BIGINT) AS tag FROM (SELECT user_id, unnest(toks) AS tok FROM t) u
  WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL),
fam AS (
  SELECT i.user_id, c.pid FROM (SELECT DISTINCT user_id, tag FROM ints) i JOIN tag_catalog c ON c.id = i.tag
  WHERE c.pid IN (4, 7, 23, 29, 61, 65))
SELECT user_id, 'empty_profile' AS problem FROM t WHERE tags_id IS NULL OR len(toks) = 0
UNION SELECT user_id, 'blank_token' FROM t WHERE tags_id IS NOT NULL AND list_contains(raw, '')
UNION SELECT user_id, 'non_integer_token' FROM t
  WHERE len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) > 0
UNION SELECT user_id, 'repeated_tag' FROM ints GROUP BY user_id HAVING count(*) > count(DISTINCT tag)
UNION SELECT user_id, 'unknown_tag' FROM ints WHERE tag NOT IN (SELECT id FROM tag_catalog WHERE level = 5)
UNION SELECT user_id, 'multiple_in_family' FROM fam GROUP BY user_id, pid HAVING count(*) > 1"""

CATALOG_ANCESTRY = """
WITH RECURSIVE walk(id, cur, path, names, looped) AS (
  SELECT id, pid, [id], [name], false FROM tag_catalog
  UNION ALL
  SELECT w.id, c.pid, list_prepend(c.id, w.path), list_prepend(c.name, w.names), list_contains(w.path, c.id)
  FROM walk w JOIN tag_catalog c ON w.cur = c.id
  WHERE NOT w.looped),
deepest AS (SELECT id, arg_max_null(cur, len(path)) AS cur, arg_max(path, len(path)) AS path,
                   arg_max(names, len(path)) AS names, bool_or(looped) AS looped
            FROM walk GROUP BY id),
ends AS (SELECT *, cur IS NULL AND NOT looped AS ok FROM deepest)
SELECT id, CASE WHEN ok THEN path[1] END AS root_id, CASE WHEN ok THEN CAST(len(path) AS INTEGER) END AS depth,
       CASE WHEN ok THEN path END AS path_ids, CASE WHEN ok THEN array_to_string(names, ' / ') END AS path_names
FROM ends"""

STREAMED_STORE = f"""
WITH fam AS (SELECT list(id) AS ids FROM tag_catalog WHERE pid IN (23, 29)),
buyers AS (SELECT DISTINCT memberid AS user_id FROM shop_orders WHERE memberid IS NOT NULL),
n AS (SELECT b.user_id, coalesce(list(a.tag_id) FILTER (WHERE a.tag_id IS NOT NULL), []) AS nt
      FROM buyers b LEFT JOIN ({_RECENCY} UNION ALL {_PAYMENT}) a ON a.user_id = b.user_id
      GROUP BY b.user_id),
s AS ({_PARSED})
SELECT coalesce(s.user_id, n.user_id) AS user_id,
       CASE WHEN n.user_id IS NULL OR (s.user_id IS NOT NULL AND NOT s.valid) THEN s.tags_id
            ELSE {_canon("list_concat(list_filter(coalesce(s.ids, []), lambda x: NOT list_contains(fam.ids, x)), n.nt)")}
       END AS tags_id
FROM s FULL JOIN n ON s.user_id = n.user_id, fam"""

_AMOUNT_BANDS = f"""
    SELECT s.memberid AS user_id, b.id AS tag_id
    FROM (SELECT memberid, CAST(floor(sum(CAST(orderamount AS DECIMAL(38, 10)))) AS BIGINT) AS spent
          FROM (SELECT * EXCLUDE (rn) FROM (
                  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC) AS rn FROM shop_orders) v
                WHERE rn = 1) latest
          WHERE orderstatus = 3 AND memberid IS NOT NULL GROUP BY memberid) s
    JOIN (SELECT id,
                 TRY_CAST(regexp_extract(rule, {_RANGE_RE}, 1) AS BIGINT) AS lo,
                 TRY_CAST(regexp_extract(rule, {_RANGE_RE}, 2) AS BIGINT) AS hi
          FROM tag_catalog WHERE pid = 70 AND regexp_matches(rule, {_RANGE_RE})) b
      ON s.spent BETWEEN b.lo AND b.hi AND b.lo <= b.hi"""

AMOUNT_BAND_ASSIGNMENTS = _AMOUNT_BANDS
AMOUNT_BAND_RUN_STORE = _accumulate_store(_AMOUNT_BANDS)

TAG_AUDIENCE_SIZES = f"""
WITH a AS (SELECT * FROM ({_ALL_ASSIGNMENTS}) x WHERE tag_id IS NOT NULL),
t AS (SELECT family_id, tag_id, count(DISTINCT user_id) AS users FROM a GROUP BY family_id, tag_id),
f AS (SELECT family_id, count(DISTINCT user_id) AS n FROM a GROUP BY family_id)
SELECT t.family_id, t.tag_id, c.name AS tag_name, t.users, round(t.users / f.n, 6) AS share
FROM t JOIN f ON t.family_id = f.family_id LEFT JOIN tag_catalog c ON c.id = t.tag_id"""

LATE_DELIVERIES = """
SELECT id, memberid, modified, finish_date, delivery_date, delay_days FROM (
  SELECT DISTINCT id, memberid, modified,
         DATE '1970-01-01' + CAST(floor(finishtime / 86400) AS INTEGER) AS finish_date,
         CAST(modified AT TIME ZONE 'UTC' AS DATE) AS delivery_date
  FROM shop_orders WHERE finishtime > 0) d,
LATERAL (SELECT CAST(delivery_date - finish_date AS INTEGER) AS delay_days)
WHERE delay_days > 1"""

_TOKENS = "list_filter(list_transform(string_split(coalesce(tags_id, ''), ','), lambda x: trim(x)), lambda x: x != '')"

_READABLE = f"""
    SELECT user_id, tags_id, toks, len(list_filter(toks, lambda x: try_cast(x AS BIGINT) IS NULL)) = 0 AS readable
    FROM (SELECT user_id, tags_id, {_TOKENS} AS toks FROM profile_store)"""

CAMPAIGN_CONTACTS = f"""
    WITH held AS (
        SELECT user_id, CAST(unnest(toks) AS BIGINT) AS tag FROM ({_READABLE}) WHERE readable)
    SELECT id AS user_id, username, email, mobile FROM members
    WHERE (email IS NOT NULL OR mobile IS NOT NULL)
      AND id IN (SELECT user_id FROM held WHERE tag = 6)
      AND id IN (SELECT user_id FROM held WHERE tag IN (24, 25, 26))
      AND id NOT IN (SELECT user_id FROM held WHERE tag = 33)"""

STORE_WITHOUT_RETIRED_TAGS = f"""
    WITH live AS (
        SELECT id FROM (SELECT * FROM tag_catalog UNION ALL SELECT * FROM value_catalog)
        WHERE level = 5 AND (state IS NULL OR state != 0)),
    held AS (
        SELECT user_id, CAST(unnest(toks) AS BIGINT) AS tag FROM ({_READABLE}) WHERE readable),
    stale AS (
        SELECT user_id, list_sort(list_distinct(list(live.id))) AS kept
        FROM held LEFT JOIN live ON tag = live.id GROUP BY user_id HAVING count(*) > count(live.id))
    SELECT s.user_id,
           CASE WHEN stale.user_id IS NULL THEN s.tags_id
                ELSE nullif(array_to_string(list_filter(kept, lambda x: x IS NOT NULL), ','), '') END AS tags_id
    FROM profile_store s LEFT JOIN stale USING (user_id)"""
BUYERS_BY_BAND_AND_MONTH = r"""
    WITH ends AS (
        SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
        FROM range(TIMESTAMP '2019-06-01', TIMESTAMP '2022-12-01', INTERVAL 1 MONTH) t(m)),
    bands AS (
        SELECT id, CAST(b[1] AS BIGINT) AS lo, CAST(b[2] AS BIGINT) AS hi
        FROM (SELECT id, regexp_extract_all(rule, '[0-9]+') AS b FROM tag_catalog
              WHERE pid = 23 AND regexp_full_match(rule, '\s*[0-9]+\s*-\s*[0-9]+\s*'))),
    latest AS (
        SELECT month_end, memberid, max(floor(finishtime / 86400)) AS day
        FROM ends JOIN shop_orders ON finishtime < epoch(month_end) + 86400
        WHERE memberid IS NOT NULL GROUP BY ALL)
    SELECT month_end, id AS tag_id, count(*) AS members
    FROM latest JOIN bands ON epoch(month_end) / 86400 - day BETWEEN lo AND hi
    GROUP BY ALL"""

CUSTOMER_VALUE_TAGS = """
    WITH versions AS (
        SELECT DISTINCT id, memberid, orderamount, finishtime FROM shop_orders o
        WHERE modified = (SELECT max(modified) FROM shop_orders x WHERE x.id = o.id)),
    buyers AS (
        SELECT memberid AS user_id,
               CAST(DATE '2022-12-21' - DATE '1970-01-01'
                    - max(floor(finishtime / 86400)) FILTER (finishtime < epoch(DATE '2022-12-22')) AS INTEGER) AS days,
               count(*) AS orders, CAST(sum(coalesce(round(orderamount * 100), 0)) AS BIGINT) AS cents
        FROM versions WHERE memberid IS NOT NULL GROUP BY memberid),
    tiers AS (
        SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_tier,
               CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_tier,
               CAST(1 + 5 * (rank() OVER (ORDER BY cents) - 1) // count(*) OVER () AS INTEGER) AS monetary_tier
        FROM buyers WHERE days IS NOT NULL)
    SELECT t.*, c.id AS tag_id
    FROM (SELECT *, (recency_tier + frequency_tier + monetary_tier) // 3 AS value FROM tiers) t
    LEFT JOIN value_catalog c ON c.pid = 100 AND c.rule = CAST(t.value AS VARCHAR)"""

TAGS_BY_STORE_VERSION = f"""
    WITH runs AS (
        SELECT version, lag(version) OVER (ORDER BY version) AS before FROM profile_runs WHERE committed_at IS NOT NULL),
    tags AS (
        SELECT version, user_id,
               list_sort(list_distinct(list_filter(list_transform({_TOKENS}, lambda x: try_cast(x AS BIGINT)), lambda x: x IS NOT NULL))) AS ids
        FROM profile_versions),
    users AS (
        SELECT runs.version, before, user_id FROM runs JOIN tags USING (version)
        UNION SELECT runs.version, before, user_id FROM runs JOIN tags ON tags.version = before),
    sets AS (
        SELECT u.version, u.user_id, coalesce(n.ids, []) AS n, coalesce(b.ids, []) AS b
        FROM users u LEFT JOIN tags n ON n.version = u.version AND n.user_id = u.user_id
        LEFT JOIN tags b ON b.version = u.before AND b.user_id = u.user_id)
    SELECT version, user_id, CASE WHEN len(n) > 0 THEN n END AS tag_ids,
           CASE WHEN NOT list_has_all(b, n) THEN list_filter(n, lambda x: NOT list_contains(b, x)) END AS added,
           CASE WHEN NOT list_has_all(n, b) THEN list_filter(b, lambda x: NOT list_contains(n, x)) END AS dropped
    FROM sets"""


ORACLES = {
    "catalog_full_scan": CATALOG_ROWS,
    "catalog_subtree": FAMILY_14_SUBTREE,
    "catalog_family_rule": FAMILY_DESCRIPTOR_RULES,
    "catalog_rules": FAMILY_TAG_RULES,
    "decode_ranges": RANGE_RULE_BOUNDS,
    "catalog_validation": CATALOG_PROBLEMS,
    "catalog_table_backup": CATALOG_ROWS,
    "descriptor_scan": PAYMENT_SOURCE_FIELDS,
    "latest_order_per_member": LATEST_FINISH_PER_MEMBER,
    "days_since_last_order": DAYS_SINCE_LATEST_FINISH,
    "payment_code_counts": PAYMENT_CODE_COUNTS,
    "payment_code_ranking": PAYMENT_CODE_RANKS,
    "top_payment_code": TOP_PAYMENT_CODE,
    "top_payment_sql": TOP_PAYMENT_CODE,
    "birthday_date_key": BIRTH_KEYS,
    "finishtime_local_text": FINISH_TEXT_UTC,
    "tag_gender": GENDER_ASSIGNMENTS,
    "tag_job": OCCUPATION_ASSIGNMENTS,
    "tag_marriage": MARITAL_ASSIGNMENTS,
    "tag_politics": POLITICAL_ASSIGNMENTS,
    "tag_age_band": AGE_BAND_ASSIGNMENTS,
    "tag_recency": RECENCY_ASSIGNMENTS,
    "tag_payment": PAYMENT_ASSIGNMENTS,
    "all_family_assignments": ALL_FAMILY_ASSIGNMENTS,
    "profile_scan": PARSED_PROFILES,
    "profile_store_normalize": NORMALIZED_PROFILES,
    "profile_upsert": GENDER_STAND_IN_UPSERT,
    "profile_merge_accumulate": RECENCY_ACCUMULATED,
    "profile_merge_overwrite": RECENCY_OVERWRITTEN,
    "profile_merge_replace_family": RECENCY_FAMILY_REPLACED,
    "gender_tag_run": GENDER_RUN_STORE,
    "gender_standalone_run": GENDER_RUN_STORE,
    "job_tag_run": OCCUPATION_RUN_STORE,
    "marriage_tag_run": MARITAL_RUN_STORE,
    "politics_tag_run": POLITICAL_RUN_STORE,
    "age_band_tag_run": AGE_BAND_RUN_STORE,
    "recency_tag_run": RECENCY_RUN_STORE,
    "payment_tag_run": PAYMENT_RUN_STORE,
    "all_families_run": ALL_FAMILIES_RUN_STORE,
    "first_run_profiles": FIRST_RUN_STORE,
    "age_band_overwrite_run": AGE_BAND_OVERWRITE_STORE,
    "profile_rerun_after_stop": ALL_FAMILIES_RUN_STORE,
    "recency_tags_stream": RECENCY_ASSIGNMENTS,
    "payment_tags_stream": PAYMENT_ASSIGNMENTS,
    "profile_stream_upsert": STREAMED_STORE,
    "tag_run_entry": GENDER_RUN_STORE,
    "tag_hierarchy_paths": CATALOG_ANCESTRY,
    "amount_band_tags": AMOUNT_BAND_ASSIGNMENTS,
    "custom_model_family": AMOUNT_BAND_RUN_STORE,
    "retired_tag_sweep": STORE_WITHOUT_RETIRED_TAGS,
    "recency_band_trend": BUYERS_BY_BAND_AND_MONTH,
    "stored_tag_history": TAGS_BY_STORE_VERSION,
}
