"""Packed sequences hold every token of every text once, in nearly as few sequences as there can be."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from salescope.llm import packing


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeé ,") for _ in range(rng.randint(1, 9))) for _ in range(500)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice((1, 20, 150, 600, 2000)))) for _ in range(150)]
    return [None, "", " ", "a" * 30_000, "<|endoftext|>", "漢字\0\n\n  x", *texts, texts[3]]


def test_pieces_read_back_as_all_tokens(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = defaultdict(list)
    for row in packing.token_pieces(docs).collect():
        pieces[row.doc_id].append(row)
    for doc, text in enumerate(texts):
        parts = sorted(pieces[doc], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert [r.start for r in parts] == [sum(p.length for p in parts[:i]) for i in range(len(parts))]
        assert all(r.length == 1024 for r in parts[1:]) and 1 <= parts[0].length <= 1024


@pytest.mark.parametrize("partitions, fan, at_once", [(1, 16, 1 << 18), (30, 2, 3), (30, 16, 1 << 18)])
def test_few_sequences_without_gaps(spark, monkeypatch, partitions, fan, at_once):
    monkeypatch.setattr(packing, "FAN", fan)
    monkeypatch.setattr(packing, "ROUND", at_once)
    rng = random.Random(partitions)
    lengths = [rng.choice((3, rng.randint(1, 300), rng.randint(300, 1024), 1024)) for _ in range(900)]
    rows = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "row long, length long, task string")
    packed = packing.pack(rows.repartition(partitions))
    assert packed.columns == ["row", "length", "task", "sequence_id", "offset"]
    found = defaultdict(list)
    for r in packed.collect():
        found[r.sequence_id].append((r.offset, r.length))
    assert sorted(n for parts in found.values() for _, n in parts) == sorted(lengths)
    for parts in found.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    assert len(found) <= sum(lengths) / 1024 * (1.02 if at_once > 3 else 1.1) + 1
    # Two sequences that are both at most half full would have been merged.
    assert sum(sum(n for _, n in parts) <= 512 for parts in found.values()) <= 1


def test_sequences_hold_the_tokens_of_their_pieces(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    packed = packing.pack(packing.token_pieces(docs)).persist()
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for r in packed.collect():
        assert whole[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == r.ids
    report = packing.packing_report(docs).collect()
    assert sorted((r.doc_id, r.piece, r.ids_crc32) for r in report) == sorted(
        (r.doc_id, r.piece, zlib.crc32(r.ids)) for r in packed.collect())
    packed.unpersist()


def test_nothing_and_too_much(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packing_report(none).collect() == []
    with pytest.raises(Exception, match="1 to 1024 tokens"):
        packing.pack(spark.createDataFrame([(2000,)], "length long"))
