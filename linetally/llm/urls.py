"""Filters URLs by rules, and by character language models where no rule fits.

URLs that a rule allows or blocks teach two Markov models over characters. A
URL without a rule is judged, query and all, by the difference of its log-likelihoods under
both, divided by its length. Each probability mixes all context lengths: counts
after a long context are smoothed by the estimate after the next shorter one.
The limit is calibrated on ruled URLs that were kept out of the counts.

Counting and scoring are aggregations and joins of DataFrames. Distinct
character sequences, not URLs, carry the models, and common ones are spread.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.skew import salted_join
from linetally.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands before the first character of an address.
START = "\x02"
#: Characters that a context-free guess is spread over.
ALPHABET = 128
#: Weight of the shorter context's estimate, in counts.
SMOOTHING = 2.0
#: Calibration looks at scores from -10 to 10 in hundredths.
STEPS = 100
REACH = 10


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    allow: bool
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_address(url: Column) -> Column:
    """The whole URL, scheme and host in lower case; a null is empty."""
    whole = F.coalesce(url, F.lit(""))
    site = F.regexp_extract(whole, r"^(?:[^/?#:]*://)?[^/?#]*", 0)
    return F.concat(F.translate(site, UPPER, LOWER), F.substring(whole, F.length(site) + 1, F.length(whole)))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Name of the longest rule that fits, or null."""
    fits = [
        F.when(((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path), F.lit(rule.name))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def sequence_scores(sequences: DataFrame, order: int) -> DataFrame:
    """``score`` of each ``sequence``: log-likelihood of its last character, accepted less rejected.

    ``sequences`` holds every distinct sequence of ``order`` characters with its counts
    ``accepted`` and ``rejected``.
    """
    ends = sequences.select("*", F.explode(F.sequence(F.lit(1), F.lit(order))).alias("width"))
    ends = ends.withColumn("end", F.expr("right(sequence, width)")).withColumn("context", F.expr("left(end, width - 1)"))
    sums = [F.sum("accepted").alias("a"), F.sum("rejected").alias("r")]
    seen = ends.groupBy("width", "end", "context").agg(*sums)
    totals = seen.groupBy("width", "context").agg(F.sum("a").alias("all_a"), F.sum("r").alias("all_r"))
    counts = seen.join(totals, ["width", "context"]).select("end", "width", "a", "r", "all_a", "all_r")
    # Very many sequences end in the same letter.
    levels = salted_join(counts, ends.select("sequence", "end"), "end").groupBy("sequence")
    levels = levels.agg(F.sort_array(F.collect_list(F.struct("width", "a", "r", "all_a", "all_r"))).alias("levels"))
    guess = F.lit(1.0 / ALPHABET)

    def smooth(shorter: Column, level: Column) -> Column:
        return F.struct(
            ((level["a"] + SMOOTHING * shorter["a"]) / (level["all_a"] + SMOOTHING)).alias("a"),
            ((level["r"] + SMOOTHING * shorter["r"]) / (level["all_r"] + SMOOTHING)).alias("r"),
        )

    score = F.aggregate("levels", F.struct(guess.alias("a"), guess.alias("r")), smooth, lambda p: F.log(p["a"]) - F.log(p["r"]))
    return levels.select("sequence", score.alias("score"))


def calibrated_limit(scored: DataFrame) -> float:
    """The score that best separates ``allowed`` rows from the others, both kinds weighing the same; 0 without both."""
    step = F.floor(F.greatest(F.lit(-REACH), F.least(F.lit(REACH), F.col("score"))) * STEPS)
    bins = scored.groupBy(step.alias("bin")).agg(F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad"))
    # At most one row for each hundredth in reach.
    rows = sorted(bins.collect())
    good, bad = sum(row["good"] for row in rows), sum(row["bad"] for row in rows)
    if not good or not bad:
        return 0.0
    best, limits, gain = 0.0, [rows[0]["bin"]], 0.0
    for row, after in zip(rows, rows[1:]):
        gain += row["bad"] / bad - row["good"] / good
        if gain > best:
            best, limits = gain, []
        if gain == best:
            limits = [*limits[:1], (row["bin"] + 1 + after["bin"]) / 2]
    return (limits[0] + limits[-1]) / 2 / STEPS


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], key: str = "page_id", url: str = "url", order: int = 5) -> DataFrame:
    """A verdict on every URL.

    Returns the key, ``host``, ``path``, ``rule`` (name, or null), ``verdict`` (``allow`` or
    ``block``) and ``score``, null where a rule decides or the URL is empty. A null
    URL or one without ``://`` has empty host and path. Rules look at host and path,
    the models at the whole URL. One without a character to score, and any where no
    rule taught both models, is allowed at a score of 0 or more. Repeated rows each get a row; other columns are ignored.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    rows = pages.select(F.col(key).alias("_key"), host.alias("host"), path.alias("path"), url_address(F.col(url)).alias("address"))
    # Joins go by a digest: an address can be longer than many rows together.
    rows = rows.withColumn("digest", F.sha2("address", 256))
    allowed = F.array(*(F.lit(rule.name) for rule in rules if rule.allow)).cast("array<string>")
    rows = materialize(rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("allowed", F.array_contains(allowed, F.col("rule"))))
    # Equal addresses are scored once; a fifth of them stays out of the counts, to calibrate.
    # Numbered, so that their sequences need not carry them.
    addresses = rows.groupBy("address", "digest").agg(
        F.count_if("allowed").alias("accepted"), F.count_if(~F.col("allowed")).alias("rejected")
    )
    calibrates = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    addresses = materialize(addresses.select("*", F.monotonically_increasing_id().alias("number"), calibrates.alias("calibrates")))
    padded = F.concat(F.lit(START * (order - 1)), "address")
    # Looks ahead from each character in turn, so the address is read once, however long.
    windows = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))."), F.lit(1))
    spread = addresses.where("address != ''").select(
        "number", "calibrates", "accepted", "rejected", F.explode(windows).alias("sequence")
    )
    learned = [F.sum(F.when(~F.col("calibrates"), F.col(name)).otherwise(0)).alias(name) for name in ("accepted", "rejected")]
    scores = sequence_scores(spread.groupBy("sequence").agg(*learned), order)
    likelihoods = salted_join(scores, spread.select("number", "sequence"), "sequence")
    means = likelihoods.groupBy("number").agg(F.avg("score").alias("score"))
    scored = materialize(means.join(addresses.select("number", "digest"), "number").select("digest", "score"))
    ruled = addresses.where(F.col("calibrates") & (F.col("accepted") + F.col("rejected") > 0)).select("digest", (F.col("accepted") > 0).alias("allowed"))
    limit = calibrated_limit(scored.join(ruled, "digest"))

    free = rows.where("rule is null")
    judged = salted_join(scored, free.where("address != ''").drop("address"), "digest").select("_key", "host", "path", "rule", F.col("score") >= limit, "score")
    decided = rows.where("rule is not null").select("_key", "host", "path", "rule", "allowed", F.lit(None).cast("double"))
    empty = free.where("address = ''").select("_key", "host", "path", "rule", F.lit(limit <= 0), F.lit(None).cast("double"))
    verdict = F.when(F.col("allowed"), "allow").otherwise("block")
    return decided.toDF("_key", "host", "path", "rule", "allowed", "score").union(judged).union(empty).select(
        F.col("_key").alias(key), "host", "path", "rule", verdict.alias("verdict"), "score"
    )
