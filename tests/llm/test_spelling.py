"""Spelling variants against a comparison of all words with each other."""

import itertools
import random
import re
from collections import Counter

import pytest

from salescope.llm import spelling


def near(one, other):
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    one, other = sorted((one, other), key=len)
    return len(other) == len(one) + 1 and any(other[:i] + other[i + 1:] == one for i in range(len(other)))


@pytest.mark.parametrize("letters", [0, 3, 6])
def test_acceptor_finds_each_pair_once(letters):
    rng = random.Random(letters)
    for _ in range(60):
        words = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(0, letters))) for _ in range(50)})
        found = [tuple(sorted(p)) for p in spelling.Acceptor(words).one_edit_apart()]
        assert len(found) == len(set(found))
        assert set(found) == {(i, j) for i, j in itertools.combinations(range(len(words)), 2) if near(words[i], words[j])}


def plain_variants(texts):
    counts = Counter()
    for text in texts:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    forms, rows = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(w, word)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        rows[word] = (n, len(others), counts[best] if forms[word] else None)
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, *rows[word]


def test_variants_equal_plain_version(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abÉé") for _ in range(rng.randint(4, 8))) for _ in range(90)]
    # A chain of forms: each word is one letter from the next, which is twice as frequent.
    texts = ["aaaaa " * 3, "aaaab " * 6, "AAAbb " * 12, "aabbb, " * 24, "abbbb\n" * 48, None, "", "12 !", "x" * 100_000 + " " + "y" * 100_000]
    texts += [" ".join(rng.choice(words) for _ in range(rng.choice((1, 30, 300)))) for _ in range(20)] + ["x" * 100_000] * 2
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "word long, text string, n int").repartition(4)
    got = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert got == set(plain_variants(texts))
    assert any(form and root != form for _, form, root, *_ in got)
    assert spelling.spelling_variants(docs.where("text is null")).collect() == []
