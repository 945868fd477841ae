"""Language identification by prediction by partial matching.

Per language a context tree of bytes is grown from a sample of labelled
texts: after every context of up to three bytes it knows which bytes followed
how often, and an escape probability for all others, which are left to the
next shorter context. The counts are then frozen, so every byte of a text has one exact
code length per language, and the language that codes the whole text in the fewest
bits is its language.

The trees of all languages are merged into one table of transitions; a
text is scored by a handful of array look-ups per byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.arrays import fold_letters, text_chunks
from salescope.llm.columns import whole_row

#: Length of a context with the byte that follows it.
DEPTH = 4
#: Labelled texts used per language, in expectation. This bounds the sample that the trees are grown from.
SAMPLE_ROWS = 500
UNKNOWN = "und"


@dataclass
class ContextTrees:
    """Frozen trees. Node 0 stands for "not in the tree", node 1 for the empty context."""

    languages: list[str]
    symbol: np.ndarray  # byte -> symbol
    step: np.ndarray  # (inner node, symbol) -> node
    cost: np.ndarray  # (node, language) -> bits of the node's last byte after the bytes before it
    escape: np.ndarray  # (inner node, language) -> bits to leave the context
    novel: float  # bits of a byte that no context knows

    def bits(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Code length of each text in each language."""
        symbols = self.symbol[data]
        total = np.zeros((len(data), len(self.languages)), np.float32)
        first = np.zeros(len(data), bool)
        first[starts[:-1][starts[:-1] < len(data)]] = True
        found = np.zeros(len(data), bool)
        grams, contexts = [], [np.ones(len(data), np.int32)]
        for _ in range(DEPTH):
            gram = self.step[contexts[-1], symbols]
            grams.append(gram)
            context = np.concatenate((np.zeros(1, np.int32), gram[:-1]))
            context[first] = 0
            contexts.append(context)
        for gram, context in zip(reversed(grams), reversed(contexts[:-1])):
            hit = ~found & (gram > 0)
            total[hit] += self.cost[gram[hit]]
            found |= hit
            left = ~found & (context > 0)
            total[left] += self.escape[context[left]]
        total[~found] += self.novel
        running = np.concatenate((np.zeros((1, total.shape[1])), np.cumsum(total, axis=0, dtype=np.float64)))
        return running[starts[1:]] - running[starts[:-1]]


def _codes(data: np.ndarray) -> np.ndarray:
    """Every run of DEPTH bytes as one number, its last byte lowest."""
    codes = np.zeros(max(len(data) - DEPTH + 1, 0), np.uint64)
    for i in range(DEPTH):
        codes = (codes << np.uint64(8)) | data[i:len(data) - DEPTH + 1 + i]
    return codes


def _count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = batch.column("language").to_numpy(zero_copy_only=False).astype(np.uint64)
        for first, last, data, starts in text_chunks(batch.column("text")):
            data, starts = fold_letters(data, starts, digits=False)
            codes = _codes(data)
            row = np.searchsorted(starts, np.arange(len(codes)), "right") - 1
            inside = np.arange(len(codes)) + DEPTH <= starts[row + 1]
            keys, counts = np.unique(
                codes[inside] | (language[first:last][row[inside]] << np.uint64(8 * DEPTH)), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))], ["code", "n"])


def _grow(languages: list[str], keys: np.ndarray, counts: np.ndarray) -> ContextTrees:
    """Build the merged trees from counted runs of DEPTH bytes per language."""
    language = (keys >> np.uint64(8 * DEPTH)).astype(np.int64)
    codes = keys & np.uint64((1 << (8 * DEPTH)) - 1)
    known = np.unique((codes & np.uint64(255)).astype(np.uint8))
    symbol = np.zeros(256, np.uint8)
    symbol[known] = np.arange(1, len(known) + 1)
    width = len(known) + 1
    novel = float(np.log2(256))

    levels = []
    for length in range(1, DEPTH + 1):
        grams, where = np.unique(codes & np.uint64((1 << (8 * length)) - 1), return_inverse=True)
        table = np.zeros((len(grams), len(languages)))
        np.add.at(table, (where, language), counts)
        levels.append((grams, table))
    sizes = [2, *(len(grams) for grams, _ in levels)]
    base = np.cumsum(sizes)  # number of the first node of each length
    step = np.zeros((base[DEPTH - 1], width), np.int32)
    cost = np.zeros((base[DEPTH], len(languages)), np.float32)
    escape = np.zeros((base[DEPTH - 1], len(languages)), np.float32)
    for length, (grams, table) in enumerate(levels, 1):
        nodes = base[length - 1] + np.arange(len(grams))
        if length == 1:
            parents, shorter = np.ones(len(grams), np.int64), np.full((len(grams), len(languages)), novel)
        else:
            before, suffixes = levels[length - 2][0], grams & np.uint64((1 << (8 * (length - 1))) - 1)
            place = np.minimum(np.searchsorted(before, grams >> np.uint64(8)), len(before) - 1)
            # A run that only begins texts has no node of its own to follow; it can't be reached.
            parents = np.where(before[place] == grams >> np.uint64(8), base[length - 2] + place, 0)
            shorter = cost[base[length - 2] + np.searchsorted(before, suffixes)]
        seen = np.zeros((base[length - 1], len(languages)))
        kinds = np.zeros_like(seen)
        np.add.at(seen, parents, table)
        np.add.at(kinds, parents, table > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            leave = np.where(seen > 0, -np.log2(kinds / (seen + kinds)), 0)
            coded = -np.log2(table / (seen + kinds)[parents])
        cost[nodes] = np.where(table > 0, coded, leave[parents] + shorter)
        own = np.unique(parents)
        escape[own] = leave[own]
        step[parents, symbol[(grams & np.uint64(255)).astype(np.int64)]] = nodes
    step[0] = 0
    return ContextTrees(languages, symbol, step, cost, escape, novel)


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ContextTrees:
    """Grow the trees from the rows with a text and a ``lang``.

    About ``sample_rows`` texts per language, picked by a hash of the text, are
    read whole; fewer where there are fewer. Without any labelled text there are no languages.
    """
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    found = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not found:
        return ContextTrees([], *[np.zeros(0)] * 4, 0.0)
    languages = sorted(found)
    chance = F.create_map(*[F.lit(x) for n in languages for x in (n, min(1.0, sample_rows / found[n]))])
    number = F.create_map(*[F.lit(x) for i, n in enumerate(languages) for x in (n, i)])
    sample = labelled.where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(chance, F.col("lang")) * 1_000_000)
    counts = sample.select("text", F.element_at(number, F.col("lang")).alias("language")).mapInArrow(
        _count_codes, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    return _grow(languages, counts["code"].to_numpy().astype(np.uint64), counts["n"].to_numpy())


def identify(docs: DataFrame, trees: ContextTrees, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to the columns in ``keep`` (default: all).

    ``score`` is the chance of the language if all are equally likely
    beforehand, ``bits_per_byte`` how well its tree predicts the text. A text that is
    NULL, empty or without a letter has language ``und`` and score 0, and so has every text if the trees know
    no language. Only the text is looked at. Columns of the added names are replaced.
    """
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
             T.StructField("bits_per_byte", T.DoubleType())]
    dropped = [f.name for f in added] + ([c for c in docs.columns if c not in keep] if keep else [])
    if not trees.languages:
        return docs.select(whole_row(docs, dropped)).select(
            "row.*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte"))
    source = docs.select(
        whole_row(docs, dropped), F.when(_has_letter(F.col("text")), F.col("text")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names_of = np.array(model.languages, dtype=object)
        for batch in batches:
            best, chance, rate = [], [], []
            for _, _, data, starts in text_chunks(batch.column("text")):
                data, starts = fold_letters(data, starts, digits=False)
                bits = model.bits(data, starts)
                least = bits.min(axis=1)
                best.append(bits.argmin(axis=1))
                chance.append(1 / np.exp2(np.minimum(least[:, None] - bits, 0)).sum(axis=1))
                rate.append(least / np.maximum(np.diff(starts), 1))
            join = lambda parts: np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names_of[join(best).astype(int)], pa.string()),
                 pa.array(join(chance)), pa.array(join(rate))], ["row", *(f.name for f in added)])

    known = F.col("bits_per_byte") > 0
    return source.mapInArrow(score, T.StructType([source.schema["row"], *added])).select(
        "row.*", F.when(known, F.col("lang_pred")).otherwise(F.lit(UNKNOWN)).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(F.lit(0.0)).alias("score"), "bits_per_byte")


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents with a recognizable language; a missing ``lang`` is filled in.

    Those without a letter go. The trees are grown from the labelled documents; if there are none, ``lang`` stays as it is.
    """
    trees = train(docs)
    if not trees.languages:
        return docs.where(_has_letter(F.col("text")))
    found = identify(docs.select(whole_row(docs), "text"), trees, keep=["row"])
    filled_in = F.coalesce(F.col("row.lang"), F.col("lang_pred"))
    return found.where(F.col("lang_pred") != UNKNOWN).select(
        *[(filled_in if c == "lang" else F.col("row")[c]).alias(c) for c in docs.columns])


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them.

    A document is held out from learning when the CRC-32 of its id, as text, is a
    multiple of 5. An empty table gives no rows; without labelled texts every language is ``und``.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    marked = docs.withColumn("held_out", F.coalesce(held_out, F.lit(True)))
    return identify(marked, train(marked.where(~F.col("held_out"))), keep=["doc_id", "held_out"]).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte")
