import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagsmith.llm.bpe_automaton import TokenAutomaton, round_trip_digests
from tagsmith.llm.packing import pack_documents, pack_lengths
from tagsmith.llm.queries import vocabulary
from tests.llm.rows import odd_documents


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_automaton_finds_the_tokens_of_the_library():
    automaton, tokenizer = TokenAutomaton(vocabulary("byte_bpe_50k.json")), library("byte_bpe_50k.json")
    pick = random.Random(4)
    texts = ["".join(pick.choice("abehinrst  .,'\n\té\u3000<|1") for _ in range(pick.randrange(50))) for _ in range(2000)]
    for text in [*texts, "a" * 70, "<|endoftext|>", "\n\n<|endoftext|> x"]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text) == ids
        assert automaton.decode(ids).decode() == text


def test_round_trip_of_whole_texts(odd):
    tokenizer = library("byte_bpe_50k.json")
    rows = {r.doc_id: r for r in round_trip_digests(odd, vocabulary("byte_bpe_50k.json")).collect()}
    for doc_id, text, *_ in odd_documents():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        row = rows.pop(doc_id)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(text or ""))
    assert not rows


def test_every_token_lies_in_one_place_of_one_sequence(odd):
    tokenizer = library("word_bpe_49k.json")
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(odd, vocabulary("word_bpe_49k.json"), 256).collect():
        documents[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, text, *_ in odd_documents():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for piece in sorted(documents.pop(doc_id), key=lambda r: r.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : at])
        assert at == len(ids)
    assert not documents
    for pieces in sequences.values():
        at = 0
        for piece in sorted(pieces, key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 256


def test_packs_hold_the_histogram_with_little_padding():
    pick = random.Random(9)
    histogram = {length: pick.randrange(1, 50) for length in range(1, 513)}
    packs = pack_lengths(histogram, 512)
    held = defaultdict(int)
    for count, pattern in packs:
        assert sum(length * each for length, each in pattern.items()) <= 512
        for length, each in pattern.items():
            held[length] += count * each
    assert held == histogram
    assert len(packs) <= 2 * 512
    assert sum(n * c for n, c in histogram.items()) > 0.98 * 512 * sum(count for count, _ in packs)


def test_no_documents(empty):
    assert pack_documents(empty, vocabulary("word_bpe_49k.json")).count() == 0
    assert round_trip_digests(empty, vocabulary("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("text", ["", None])
def test_a_text_without_tokens_is_its_end_mark(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = pack_documents(docs, vocabulary("word_bpe_49k.json")).collect()
    assert (row.start, row.length, row.doc_tokens, row.offset) == (0, 1, 1, 0)
