"""Shards, fingerprints, quality rules, classifiers, language models, URL filters and the pipeline."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

import corpus_pipeline
from tagsmith.llm import labelled, language_model, queries, repetition, sharding, subword_classifier, toxicity, url_templates, winnowing
from tagsmith.llm.url_templates import UrlRule
from tests.llm.rows import odd_documents, prose


def test_smallest_capacity_equals_trying_all():
    random = np.random.default_rng(3)
    for _ in range(50):
        sizes, shards = random.integers(0, 30, 12), int(random.integers(1, 6))
        capacity = sharding.smallest_capacity(sizes, shards)
        cuts = sharding.cut_points(sizes, shards)
        parts = [int(sizes[a:b].sum()) for a, b in zip(cuts[:-1], cuts[1:])]
        assert len(parts) == shards and sum(parts) == sizes.sum() and max(parts) <= capacity

        def needed(limit):
            count, room = 1, limit
            for size in sizes:
                if size > room:
                    count, room = count + 1, limit
                room -= size
            return count

        assert capacity == 0 or sizes.max() > capacity - 1 or needed(capacity - 1) > shards


def test_shards_hold_equal_texts_together_and_number_their_rows(odd, empty):
    rows = sharding.assign_shards(odd, 5).collect()
    texts = {doc_id: text or "" for doc_id, text, *_ in odd_documents()}
    shard_of, slots = defaultdict(set), defaultdict(list)
    for row in rows:
        text = texts[row.doc_id]
        assert (row.size, row.text_crc32) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
        shard_of[text].add(row.shard)
        slots[row.shard].append(row.slot)
    assert len(rows) == len(texts) and all(len(found) == 1 for found in shard_of.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sharding.assign_shards(empty, 5).count() == 0


def winnowed(text):
    """(hash, position) of the least hash of each window, the rightmost of equal ones."""

    def joined(values, distance):
        pairs = [(a, b) for a, b in zip(values, values[distance:])]
        numbers = (np.array(pair, np.int64).view(np.uint64).tolist() for pair in pairs)
        chained = [xxh64(b.to_bytes(8, "little"), xxh64(a.to_bytes(8, "little"), 42).intdigest()).intdigest() for a, b in numbers]
        return np.array(chained, np.uint64).view(np.int64).tolist()

    words = [xxh64(word, 42).intdigest() for word in re.findall(r"[^\x20\x09-\x0D]+", text)]
    grams = np.array(words, np.uint64).view(np.int64).tolist()
    if len(words) > 3:
        grams = joined(joined(grams, 1), 2)
        hashes = [gram & 0x7FFFFFFF for gram in grams]
        windows = [range(i, i + 4) for i in range(len(hashes) - 3)] or [range(len(hashes))]
        return {min((hashes[i], -i) for i in window) for window in windows}
    return None


def test_fingerprints_keep_the_least_hash_of_each_window(spark):
    texts = [t or "" for _, t, *_ in odd_documents()] + ["a b c d " * 9, "x " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in winnowing.with_fingerprint(docs, "text", "found").collect():
        expected, words = winnowed(row.text), row.text.split()
        if expected is None:
            assert len(row.found) == bool(words)
        else:
            assert {(x >> 32, (x & 0xFFFFFFFF) - (1 << 32) + 1) for x in row.found} == expected


def test_likeness_is_the_share_of_common_hashes(odd):
    def share(a, b):
        a, b = {x >> 32 for x in a}, {x >> 32 for x in b}
        return len(a & b) / len(a | b) if a | b else 1.0

    rows = {r.doc_id: r for r in winnowing.compare_with_next(odd).collect()}
    ids = sorted(rows)
    for doc_id, following in zip(ids, ids[1:] + ids[:1]):
        row = rows[doc_id]
        assert row.near_edited == pytest.approx(share(row.fingerprint, row.edited_fingerprint))
        assert row.near_next == pytest.approx(share(row.fingerprint, rows[following].fingerprint))


def test_rows_without_an_id_are_fingerprinted(spark):
    for rows in ([(None, "a b"), (None, None)], [(None, "a b"), (3, "c d"), (5, None)]):
        table = spark.createDataFrame(rows, "doc_id long, text string")
        found = winnowing.compare_with_next(table).collect()
        assert sorted(r.n_chars for r in found) == sorted(len(t or "") for _, t in rows)
    assert {r.doc_id: r.edited for r in found}[3] == "c "


def test_edited_texts_and_neighbours(odd, empty):
    rows = {r.doc_id: r for r in winnowing.compare_with_next(odd).collect()}
    texts = {doc_id: text or "" for doc_id, text, *_ in odd_documents()}
    ids = sorted(texts)
    for doc_id, following in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[doc_id], len(texts[doc_id]) // 2
        assert rows[doc_id].edited == text[: len(text) - half] + texts[following][:half]
        assert rows[doc_id].n_chars == len(text)
        assert 0 <= rows[doc_id].near_next <= 1 and 0 <= rows[doc_id].near_edited <= 1
    assert rows[10].fingerprint == rows[16].fingerprint
    assert winnowing.compare_with_next(empty).count() == 0


def test_repetition_counts(odd):
    rows = {r.doc_id: r.found for r in odd.select("doc_id", repetition.repetition()("text").alias("found")).collect()}
    for doc_id, text, *_ in odd_documents():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        threes = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(threes)
        repeated = {j for i, three in enumerate(threes) if count[three] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        row = rows[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.kept and row.base_failed)


def test_repeated_passages_fail_and_one_repeated_title_does_not():
    from tests.llm.rows import prose

    passage, body = prose(5, 40), prose(6, 300)
    texts = pa.array([f"{body}\n{passage}\n{passage}\n{passage}\n{passage}\n{passage}\n{passage}", f"My title\n{body}\nMy title"])
    found = repetition.measure(texts, repetition.MAX_REPEATED_SHARE, repetition.MAX_REPEATED_LINE_SHARE)
    assert found["kept"].tolist() == [False, True]


def test_repeated_shares_equal_those_counted_by_hand():
    title, body = "A title of five words", prose(6, 80)
    texts = [t or "" for _, t, *_ in odd_documents() if len(t or "") < 10_000]
    texts += [f"{title}\n{body}\n{title}", f"{body} {prose(7, 30)} {body}", "la " * 60, f"{prose(8, 9)}\n" * 8, "été là " * 20 + body]
    found = repetition.measure(pa.array(texts), repetition.MAX_REPEATED_SHARE, repetition.MAX_REPEATED_LINE_SHARE)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        total = max(1, sum(map(len, words)))
        shares = {}
        for n in repetition.MAX_REPEATED_SHARE:
            grams = [tuple(words[j : j + n]) for j in range(len(words) - n + 1)]
            inside = {k for j, gram in enumerate(grams) if gram in grams[:j] for k in range(j, j + n)}
            shares[n] = sum(len(words[k]) for k in inside) / total
        lines = text.split("\n")
        again = [line for j, line in enumerate(lines) if line in lines[:j]]
        line_share = sum(len(w) for line in again for w in re.findall(r"[^\x20\x09-\x0D]+", line)) / total
        assert found["repeated_share"][i] == pytest.approx(max(shares.values()))
        assert found["repeated_line_share"][i] == pytest.approx(line_share)
        over = line_share > repetition.MAX_REPEATED_LINE_SHARE or any(shares[n] > x for n, x in repetition.MAX_REPEATED_SHARE.items())
        assert found["kept"][i] == (not over and not found["base_failed"][i])


def subword_features(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    plain = re.sub(r"[\x09-\x0D]", " ", text).encode()
    grams = [plain[i : i + n] for n in (3, 4) for i in range(len(plain) - n + 1)]
    repeats = [("again",) for a, b in zip(words, words[1:]) if a == b]
    return [("word", w) for w in words] + [("gram", g) for g in grams if b" " not in g[1:-1]] + repeats


def toxicity_features(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[A-Za-z\x80-\U0010FFFF]+", text)]
    stems = [("stem", w.encode()[:n]) for w in words for n in (4, 5)]
    return [("word", w) for w in words] + stems + [("pair", *p) for p in zip(words, words[1:])] + [("skip", *p) for p in zip(words, words[2:])]


@pytest.mark.parametrize(("model", "by_hand"), [(subword_classifier, subword_features), (toxicity, toxicity_features)])
def test_texts_have_the_features_listed_by_hand(model, by_hand):
    texts = ["", "Zoë’s café  costs 12€\n\n漢字かな交じり文 🙂", None, "a", "no no NO no", "ab", " the river\tthe\n", "one two three one two", "é"]
    numbers, bounds = model.text_features(pa.array(texts))
    known = {}
    for text, a, b in zip(texts, bounds, bounds[1:]):
        expected, found = Counter(by_hand(text or "")), Counter(numbers[a:b].tolist())
        assert sorted(expected.values()) == sorted(found.values())
        alone, _ = model.text_features(pa.array([text], pa.string()))
        assert Counter(alone.tolist()) == found  # neighbours in a batch add nothing
        known[text] = set(expected), set(found)
    for names, ids in known.values():
        for other_names, other_ids in known.values():
            assert len(names & other_names) == len(ids & other_ids)


@pytest.mark.parametrize(("query", "label"), [(queries.document_quality, "quality"), (queries.document_toxicity, "toxic")])
def test_held_out_documents_are_told_apart(spark, data_dir, query, label):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    found = query(spark, f"{data_dir}/sf0.01").join(labels, "doc_id").where("held_out").select("predicted", "score", label).toPandas()
    common = max(found[label].mean(), 1 - found[label].mean())
    assert (found.predicted == found[label]).mean() > common
    good, bad = found.score[found[label] == 1], found.score[found[label] == 0]
    assert np.mean(good.values[:, None] > bad.values) > 0.9


def test_scores_of_odd_texts_are_probabilities(odd, empty):
    texts, labels = pa.array([None, "", "a b", "c d e"]), np.array([0, 1, 0, 1])
    for score in (
        toxicity.toxicity_score(toxicity.train(texts, labels)),
        subword_classifier.quality_score(subword_classifier.train(texts, labels)),
    ):
        found = [r[0] for r in odd.select(score("text")).collect()]
        assert len(found) == len(odd_documents()) and all(0 <= x <= 1 for x in found)
        assert empty.select(score("text")).count() == 0
    nothing = pa.array([], pa.string())
    assert toxicity.train(nothing, np.array([])).bias == 0


def test_documents_like_the_target_lose_less(spark, odd, empty):
    rows = [(i, ("red green blue " if i % 2 else "otto anna hannah ") * (i + 1)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.cross_entropy_difference(docs.withColumn("in_target", F.when(F.col("doc_id") % 2 == 1, True))).collect()
    assert len(found) == 40 and all((r.difference < 0) == (r.doc_id % 2 == 1) for r in found)
    for target in (F.col("doc_id") % 2 == 1, F.lit(None).cast("boolean")):
        odd_rows = language_model.cross_entropy_difference(odd.withColumn("in_target", target)).collect()
        words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in odd_documents()}
        assert {r.doc_id: r.n_tokens for r in odd_rows} == words
        assert all(np.isfinite(r.difference) for r in odd_rows)
    assert language_model.cross_entropy_difference(empty.withColumn("in_target", F.lit(True))).count() == 0


def test_the_order_of_words_is_learned(spark):
    orders = ("one two three four ", "four three two one ")
    docs = spark.createDataFrame([(i, orders[i % 2] * 20, i % 2 == 0) for i in range(20)], "doc_id long, text string, in_target boolean")
    found = {r.doc_id: r.difference for r in language_model.cross_entropy_difference(docs).collect()}
    assert all(found[i] < 0 < found[i + 1] - 1 for i in range(0, 20, 2))


@pytest.mark.parametrize("frequent", [0, 2, 1000])
def test_losses_equal_those_counted_by_hand(spark, frequent):
    docs = [(1, "a b a b", True), (2, "a c", False), (3, None, True), (4, "b", None), (5, "a b a d a", True)]
    marked = spark.createDataFrame(docs, "doc_id long, text string, in_target boolean")
    found = {r.doc_id: r for r in language_model.cross_entropy_difference(marked, frequent).collect()}
    words = {i: (t or "").split() for i, t, _ in docs}
    ngrams = {i: [*held, *zip(["", *held], held)] for i, held in words.items()}
    target = [i for i, _, chosen in docs if chosen]
    for name, corpus, scale in (("target_loss", target, 1), ("background_loss", list(words), 9 / 12)):
        for i, held in ngrams.items():
            others = Counter(ngram for j in corpus if j != i for ngram in ngrams[j])
            total = -sum(np.log((scale * others[ngram] + 0.5) / (9 * 1.5)) for ngram in held)
            assert found[i][name] == pytest.approx(total / max(len(held), 1))
            assert found[i].n_tokens == len(words[i])


@pytest.mark.parametrize("most", [0, 100])
def test_marks_equal_membership(spark, monkeypatch, most):
    monkeypatch.setattr(labelled, "MOST_BITMAPS", most)
    chosen = {0, 1, 7, 8, 32_767, 32_768, 32_769, 100_000, 10**12, -5, -40_000}
    docs = [(i,) for i in [*chosen, None, 2, 9, 32_770, 32_766, 99_999, 10**12 + 1, -6, -32_768]]
    ids = spark.createDataFrame([(i,) for i in [*chosen, *chosen, None]], "doc_id long")
    found = labelled.with_mark(spark.createDataFrame(docs, "doc_id long"), ids, "chosen").collect()
    assert len(found) == len(docs) and {r.doc_id for r in found if r.chosen} == chosen


def test_url_rules_and_templates(spark):
    # page addresses made up for the test
    urls = ["http://A.Example.ORG/en/1x?q#f", "https://example.org", None, "no address", "x://com/fr/1://y", "x://notcom/fr/2", "http://shop.com/de/9"]
    urls += [f"http://news.net/{part}/{i}" for part in ("spam", "good") for i in range(60)]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    labels = spark.createDataFrame([(i, "spam" in (url or "")) for i, url in enumerate(urls) if i % 2], "page_id long, unwanted boolean")
    rules = [UrlRule("org", "/", "allow"), UrlRule("example.org", "/en/1", "block"), UrlRule("com", "/fr/", "allow"), UrlRule("com", "/de/", "block")]
    found = {r.page_id: r for r in url_templates.judge_urls(pages, labels, rules).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(7)] == [
        ("a.example.org", "/en/1x", "example.org/en/1"),
        ("example.org", "", None),
        ("", "", None),
        ("", "", None),
        ("com", "/fr/1://y", "com/fr/"),
        ("notcom", "/fr/2", None),
        ("shop.com", "/de/9", "com/de/"),
    ]
    assert found[0].verdict == found[6].verdict == "block"
    for i, url in enumerate(urls[7:], 7):
        assert found[i].verdict == ("block" if "spam" in url else "allow")
    assert found[7].template == "/spam"
    assert url_templates.judge_urls(pages.limit(0), labels.limit(0), rules).count() == 0


def plain_tree(pages, settings):
    """(template, blocked) of each (host, segments), one branch after the other."""
    labels = [bad for _, _, bad in pages if bad is not None]
    overall, found = (sum(labels) + 1) / (len(labels) + 2), {}

    def follow(host, members, template, above, level):
        bad, n = sum(b is True for _, b in members), sum(b is not None for _, b in members)
        share = (bad + settings.prior * above) / (n + settings.prior)
        names, below = defaultdict(list), defaultdict(list)
        for segments, b in members:
            if 0 < bad < n and len({s for s, _ in members}) > 1 and len(segments) > level:
                names[segments[level]].append((segments, b))
            else:
                found[host, segments] = (template or "/", 1 - share < settings.least_purity)
        for name, held in names.items():
            known = [b for _, b in held if b is not None]
            apart = known and abs(sum(known) / len(known) - share) > settings.deviation * np.sqrt(share * (1 - share) / len(known))
            varies = len(names) > settings.many_names and len(held) < settings.few_pages
            below[name if apart and not varies else "*"] += held
        for name, held in below.items():
            follow(host, held, f"{template}/{name}", share, level + 1)

    for host in {host for host, _, _ in pages}:
        follow(host, [(s, b) for h, s, b in pages if h == host], "", overall, 0)
    return found


def test_templates_equal_those_of_a_plain_tree(spark):
    pick = np.random.default_rng(8)
    pages = []
    for i in range(1500):  # bad pages show in the fourth segment, on one host also in the first
        host, kind = ("a", "b", "c")[pick.integers(3)], ("good", "spam", "misc")[pick.integers(3)]
        path = ("shop" if host != "c" or kind != "spam" else "x", f"slug-{'abcdefghij'[i % 10]}{'klmnopqrstu'[i % 11]}", "view", kind, "end")
        pages.append((host, path[: pick.integers(3, 6)], None if i % 3 == 0 else bool(kind == "spam") ^ bool(i % 50 == 1)))
    pages.append(("d", (), None))
    table = spark.createDataFrame(pages, "host string, segments array<string>, unwanted boolean")
    settings = url_templates.TreeSettings()
    rows = url_templates.template_tree(table, settings).collect()
    found = {(r.host, tuple(r.segments)): (r.template, r.blocked) for r in rows}
    assert found == plain_tree(pages, settings) and len(rows) == len(found)
    deep = [r for r in rows if r.host == "a" and len(r.segments) > 3]
    assert {r.blocked for r in deep if r.segments[3] == "spam"} == {True} and {r.blocked for r in deep if r.segments[3] == "good"} == {False}


def test_named_slugs_share_a_template(spark):
    slugs = [f"{a}{b}-{c}" for a in "abcdefgh" for b in "klmnop" for c in "uvwxyz"]
    pages = [("host", ("news", slug), i % 4 == 0) for i, slug in enumerate(slugs)]
    table = spark.createDataFrame(pages, "host string, segments array<string>, unwanted boolean")
    assert [r.template for r in url_templates.template_tree(table).select("template").distinct().collect()] == ["/*/*"]


def test_stages_keep_the_columns_and_drop_copies(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
    texts = [row.text for row in kept.collect()]
    assert len(texts) == len(set(texts))
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_stages_on_odd_rows_and_none(spark, data_dir):
    folder, long = f"{data_dir}/sf0.001", prose(7, 50_000)
    rows = [(None, prose(1, 90), 1), (None, prose(2, 90), 1), (1, prose(3, 90), None), (1, prose(3, 90), None)]
    rows += [(2, prose(3, 90), 2), (3, None, 3), (4, "", 4), (5, long, 5), (6, long + " end", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    left = [[None, None, 1, 1, 2, 5, 6], [None, None, 1, 1, 2, 3, 4, 5, 6], [None, None, 1, 1, 3, 4, 5]]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, left):
        found = [row.doc_id for row in stage(spark, docs, folder).collect()]
        assert sorted(found, key=str) == sorted(ids, key=str), name
    pieces = corpus_pipeline.pack(spark, docs, folder).collect()
    assert {row.doc_id for row in pieces} == {row[0] for row in rows}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_edited_digest_of_the_query(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    row = queries.fingerprints_under_edits(spark, folder).orderBy("doc_id").first()
    first, second = (r.text for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").limit(2).collect())
    half = len(first) // 2
    assert row.edited_sha256 == hashlib.sha256((first[: len(first) - half] + second[:half]).encode()).hexdigest()
