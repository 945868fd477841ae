"""The corpus pipeline as a whole, over made-up documents."""

import random
import tempfile
from collections import defaultdict

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, rows, items):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return corpus_pipeline.run(spark, root).collect()


def test_each_stage_takes_effect(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    texts = {i: " ".join(rng.choice(words) for _ in range(60)) for i in range(40)}
    texts |= {100 + i: texts[i] for i in range(5)} | {200: "123 ?", 201: None}
    item = "which of these nine made up planets has the longest day of all"
    texts[300] = f"{texts[30][:150]} {item} {texts[31][:150]}"
    got = run(spark, [(i, t, rng.choice(("en", None)), "web", 1) for i, t in texts.items()], [(1, item)])
    copies = defaultdict(set)
    for row in got:
        copies[row.text].add(row.doc_id)
    # Without the texts that have no letter, hold the item or are copies, all are left, each in one place.
    assert set(copies) == {texts[i] for i in range(40)} and all(len(ids) == 1 for ids in copies.values())
    assert len({(r.shard, r.slot) for r in got}) == len(got)


def test_no_documents(spark):
    assert run(spark, [], [(1, "a question that nobody asks")]) == []
    assert run(spark, [], []) == []
