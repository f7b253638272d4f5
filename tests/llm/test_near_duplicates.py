import re

import numpy as np

from tagsmith.llm import sketch_dedup
from tagsmith.llm.sketch_dedup import SetSketcher, SketchSettings, estimate_overlap, near_duplicates
from tests.llm.rows import odd_documents


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(sets, percent):
    found = {i: i for i in sets}

    def top(i):
        while found[i] != i:
            i = found[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                found[y] = x
    return {i: top(i) for i in sets}


def test_groups_equal_those_of_all_pairs(odd):
    sets = {doc_id: shingles(text) for doc_id, text, *_ in odd_documents()}
    rows = {r.doc_id: r for r in near_duplicates(odd, 85).collect()}
    assert {i: r.component_id for i, r in rows.items()} == groups(sets, 85)
    assert {i: r.n_shingles for i, r in rows.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_large_group_of_edited_copies(spark):
    random = np.random.default_rng(5)
    base = [f"w{i}" for i in range(400)]
    texts = {}
    for doc_id in range(300):  # made-up copies with up to 24 changed words each, some changed alike
        words = list(base)
        for place in random.integers(0, 60, random.integers(0, 25)) * 6:
            words[place] = f"x{place}-{random.integers(0, 2)}"
        texts[doc_id] = " ".join(words)
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 80).collect()
    assert {r.doc_id: r.component_id for r in rows} == groups({i: shingles(t) for i, t in texts.items()}, 80)


def test_pairs_inside_a_family_just_below_the_limit(spark):
    # made-up texts: one template, each with an ending of its own; pairs share three more words
    template, texts = " ".join(f"w{i}" for i in range(404)), {}
    for doc_id in range(800):
        owner = [doc_id - doc_id % 2 if doc_id < 200 and place < 3 else doc_id for place in range(51)]
        texts[doc_id] = " ".join([template, *(f"x{who}-{place}" for place, who in enumerate(owner))])
    sets = [shingles(texts[i]) for i in range(3)]
    assert len(sets[0] & sets[2]) / len(sets[0] | sets[2]) < 0.8 < len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 80).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 if i < 200 else i for i in texts}


def counted(monkeypatch, name):
    """The calls of a function of the module, as a list that grows with each."""
    calls, real = [], getattr(sketch_dedup, name)
    monkeypatch.setattr(sketch_dedup, name, lambda *given: calls.append(name) or real(*given))
    return calls


def test_documents_are_not_dealt_again_for_a_few_links(spark, monkeypatch):
    # made-up texts: one template, each with an ending of its own; 20 pairs share more words
    template, texts = " ".join(f"w{i}" for i in range(404)), {}
    for doc_id in range(800):
        owner = [doc_id - doc_id % 2 if doc_id < 40 and place < 3 else doc_id for place in range(51)]
        texts[doc_id] = " ".join([template, *(f"x{who}-{place}" for place, who in enumerate(owner))])
    dealt = counted(monkeypatch, "_long_bands")
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 80).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 if i < 40 else i for i in texts}
    assert len(dealt) == 1


def test_full_sets_are_made_once(odd, monkeypatch):
    made = counted(monkeypatch, "_full_sets")
    near_duplicates(odd, 85).collect()
    assert len(made) == 1


def test_no_documents(empty):
    assert near_duplicates(empty).count() == 0


def test_sketch_of_a_union_is_the_maximum():
    sketcher = SetSketcher(SketchSettings())
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 900).astype(np.uint64)
    a, b = hashes[:600], hashes[300:]
    assert (np.maximum(sketcher.registers(a), sketcher.registers(b)) == sketcher.registers(hashes)).all()


def test_overlap_is_estimated_within_the_slack():
    settings = SketchSettings()
    sketcher = SetSketcher(settings)
    hashes = np.random.default_rng(2).integers(0, 1 << 63, (50, 1000)).astype(np.uint64)
    a = np.stack([sketcher.registers(h[:900]) for h in hashes])
    b = np.stack([sketcher.registers(h[100:]) for h in hashes])
    found = estimate_overlap(a, b, np.full(50, 900.0), np.full(50, 900.0), settings.base)
    assert np.abs(found - 0.8).max() < settings.slack
    assert abs(found.mean() - 0.8) < 0.03


def test_bands_follow_from_the_percent():
    assert [SketchSettings.at(percent).bands for percent in (85, 80, 100)] == [24, 38, 24]
