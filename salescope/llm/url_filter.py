"""Allow or block pages by a list of canonical URLs.

A rule names a host and the beginning of a path; it holds for the host and all
its subdomains. For each page every listed URL that could apply is one of few
combinations of a host suffix and a path prefix. A blocked Bloom filter of the
list rejects almost all of them where the page is read; the rest meets the
list in an exact hash join, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm import bloom
from salescope.llm.columns import lower_ascii
from salescope.sources.sinks import stored


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from behind the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _candidates(host: Column, path: Column, label_counts: list[int], path_lengths: list[int]) -> Column:
    """Every host suffix with as many labels as some rule's host, with every path prefix that is as long as some rule's."""
    def up_to(most: Column, numbers: list[int]) -> Column:
        return F.filter(F.array(*[F.lit(n) for n in numbers]).cast("array<int>"), lambda n: n <= most)

    hosts = F.transform(up_to(_labels(host), label_counts),
                        lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    lengths = up_to(F.char_length(path), path_lengths)
    return F.flatten(F.transform(hosts, lambda h: F.transform(
        lengths, lambda n: F.struct(h.alias("rule_host"), F.substring(path, F.lit(1), n).alias("rule_path")))))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` has ``host, path, verdict``. Of the rules that fit, the longest
    wins (host and path together); of equally long ones, the one with the longer host; a rule
    listed with both verdicts blocks. Rules with a NULL are ignored. A page without a
    fitting rule, or without a URL, gets ``default``. Repeated pages are
    judged separately, and other columns of ``pages`` are ignored.
    """
    listed = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
    # Stored because it is read several times, and because Spark splits the pages of a rule that fits very many only if the
    # other side of the join is a plain table.
    listed = stored(listed.groupBy(lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path")).agg(
        F.max("verdict").alias("rule_verdict")))
    rule_key = F.xxhash64("rule_host", "rule_path")
    words = bloom.words_for(listed.count())
    listed_filter = bloom.build(listed, rule_key, words)
    # Distinct numbers of labels and lengths of paths: a few thousand at the very most.
    label_counts, lengths = listed.agg(
        F.collect_set(_labels(F.col("rule_host"))), F.collect_set(F.char_length("rule_path"))).first()

    # The row's own number keeps repeated pages apart; it is set before any exchange.
    judged = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.monotonically_increasing_id().alias("_row"))
    # The page's own URL always goes on, which keeps every page and spreads the join's
    # keys; the other candidates go on if the filter may hold them.
    own = F.array(F.struct(F.col("host").alias("rule_host"), F.col("path").alias("rule_path")))
    candidates = F.concat(own, _candidates(F.col("host"), F.col("path"), label_counts, lengths))
    judged = judged.withColumn("_candidate", F.explode(F.array_distinct(candidates))).select(
        "page_id", "host", "path", "_row", F.col("_candidate.rule_host"), F.col("_candidate.rule_path"))
    is_own = (F.col("rule_host") == F.col("host")) & (F.col("rule_path") == F.col("path"))
    judged = judged.where(
        is_own | bloom.might_contain(listed_filter, rule_key, words))
    rule = F.concat("rule_host", "rule_path")
    best = F.when(F.col("rule_verdict").isNotNull(), F.struct(
        F.char_length(rule).alias("length"), F.char_length("rule_host").alias("host_length"),
        rule.alias("rule"), F.col("rule_verdict").alias("verdict")))
    return (judged.join(listed, ["rule_host", "rule_path"], "left")
            .groupBy("_row", "page_id", "host", "path").agg(F.max(best).alias("_best"))
            .select("page_id", "host", "path", F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))
