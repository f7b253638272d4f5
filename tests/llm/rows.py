"""Small documents made up for the tests."""

import random

WORDS = "the of and river stone light walks under old bridge morning quiet boats carry grain over water with lamps".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def edited(text: str, seed: int, changes: int) -> str:
    words, pick = text.split(), random.Random(seed)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"edit{pick.randrange(10**6)}"
    return " ".join(words)


def odd_documents() -> list[tuple]:
    """(doc_id, text, score, rank): copies, near copies, nulls, empty, short and very long texts.

    The last two columns only clash with names that the jobs use themselves.
    """
    base, other = prose(1, 300), prose(2, 120)
    texts = [base, base.upper(), base, None, "", " \n\t ", "one", "One", "one two three four", other, other + " more", prose(3, 60_000)]
    texts += [edited(base, seed, 1 + seed % 6) for seed in range(40)]
    texts += [f"{prose(50, 60)} {prose(seed, 60)}" for seed in range(100, 130)]
    texts += ["Zoë’s café  costs 12€\n\n漢字かな交じり文 🙂", "line\nline\nline\nother", "don't\u00a0 stop <|endoftext|> now"]
    return [(10 + 3 * i, text, 0.5, i) for i, text in enumerate(texts)]


SCHEMA = "doc_id long, text string, score double, rank int"
