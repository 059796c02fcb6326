"""Allow or block web addresses by rules and, where none fits, by character language models.

Rules name a host and a path prefix.  Addresses that a rule decides also teach two
variable-order Markov models over characters, one of allowed and one of blocked
addresses.  An address without a rule gets the verdict of the model under which its
characters are likelier, per character and against a calibrated threshold.

The models are a table with the exact counts of every run of characters, which grows
with the addresses.  A run of ORDER + 1 characters decides what its last one adds to an
address's score, so that is worked out once per run and joined to the addresses.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from quarry.llm.shared import stored, without

#: Longest context in characters; each shorter one, down to none, smooths the next.
ORDER = 4
#: Runs of characters up to which their table is sent to all executors.
MOST_BROADCAST_RUNS = 300_000
#: Scores are added up as whole multiples of this, so that the order doesn't matter.
STEP = 1e-9
#: Weight of the shorter context's estimate, in characters seen.
SMOOTHING = 2.0
#: One in so many ruled addresses calibrates the threshold instead of teaching the models.
HELD_OUT = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), path


def ruled(urls: DataFrame, rules: list[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and the rule's ``verdict`` (both null where no rule fits).

    ``rules`` holds ("allow" or "block", host plus path prefix).  A rule fits its
    host and that host's subdomains; the longest fitting rule wins, and among equal
    lengths the first.
    """
    host, path = host_and_path(F.col(url_col))
    found = without(urls, "host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, pattern in sorted(reversed(rules), key=lambda r: len(r[1])):
        site, slash, rest = pattern.partition("/")
        fits = (F.concat(F.lit("."), F.col("host")).endswith("." + site)) & F.col("path").startswith(slash + rest)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return found.withColumns({"rule": rule, "verdict": verdict})


@F.pandas_udf(ArrayType(StringType()))
def _runs(addresses: pd.Series) -> pd.Series:
    """Every character of an address and its end, each after the ORDER characters before it."""
    padded = ("\x02" * ORDER + a + "\x03" for a in addresses)
    return pd.Series([[p[i:i + ORDER + 1] for i in range(len(p) - ORDER)] for p in padded], dtype=object)


def run_scores(counts: DataFrame) -> DataFrame:
    """For each run of ORDER + 1 characters in ``counts`` (run, allowed, blocked) the
    log-likelihood of its last character when allowed minus when blocked, in STEPs.

    Each context's estimate is smoothed by that of the next shorter one.
    """
    shorter = None
    for k in range(ORDER + 1):
        context = Window.partitionBy(F.substring("run", 1, k))  # a row for each character that follows
        level = (counts.groupBy(F.substring("run", ORDER + 1 - k, k + 1).alias("run"))
                 .agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
                 .withColumns({f"{c}_seen": F.sum(c).over(context) for c in ("allowed", "blocked")}))
        if shorter is None:
            level = level.withColumns({"p_allowed": F.lit(1 / 128), "p_blocked": F.lit(1 / 128)})
        else:
            level = level.withColumn("end", F.substring("run", 2, k)).join(shorter.withColumnRenamed("run", "end"), "end")
        shorter = level.select("run", *[((F.col(c) + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"{c}_seen") + SMOOTHING)).alias(f"p_{c}")
                                        for c in ("allowed", "blocked")])
    return shorter.select("run", F.round((F.log("p_allowed") - F.log("p_blocked")) / STEP).cast("long").alias("steps"))


def score_addresses(addresses: DataFrame) -> DataFrame:
    """Add ``score``, the mean over an address's characters, to rows (key, address, n,
    verdict, held); those with a verdict that aren't held out teach the models."""
    runs = addresses.select("key", "n", "verdict", "held", F.explode(_runs("address")).alias("run"))
    taught = lambda kind: F.sum(F.when((F.col("verdict") == kind) & ~F.col("held"), F.col("n")).otherwise(0))
    counts = stored(runs.groupBy("run").agg(taught("allow").alias("allowed"), taught("block").alias("blocked")), "address-runs")
    scores = stored(run_scores(counts), "run-scores")
    scores = F.broadcast(scores) if scores.count() <= MOST_BROADCAST_RUNS else scores
    means = runs.select("key", "run").join(scores, "run").groupBy("key").agg((F.sum("steps") * STEP / F.count(F.lit(1))).alias("score"))
    return addresses.join(means, "key")


def best_threshold(scored: DataFrame) -> float:
    """The score at which the held-out addresses of both kinds are told apart best (mean
    of both recalls); 0 if a kind has none."""
    share = lambda kind: F.sum(F.when(F.col("verdict") == kind, F.col("n")).otherwise(0))
    bins = (scored.where("held and verdict is not null").select("verdict", "n", F.round("score", 2).alias("score"))
            .where(F.abs("score") < 50)
            .groupBy("score").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
            .toPandas().sort_values("score"))  # at most 10,000 bins
    allowed, blocked = bins["allowed"].to_numpy(float), bins["blocked"].to_numpy(float)
    if not (allowed.sum() and blocked.sum()):
        return 0.0
    below = np.cumsum(blocked) / blocked.sum() - np.cumsum(allowed) / allowed.sum()
    best = np.flatnonzero(below >= below.max() - 1e-12)
    edges = np.append(bins["score"].to_numpy(float), bins["score"].max() + 0.01)
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def filter_urls(urls: DataFrame, rules: list[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to every row.

    ``verdict`` is the fitting rule's or else the models': "allow" where ``score``
    reaches the threshold.  Without ruled addresses of both kinds the models can't
    tell, and such rows are allowed, as are addresses with neither host nor path.
    """
    found = without(ruled(urls, rules, url_col), "_key", "score").withColumn("_key", F.xxhash64(F.concat("host", "path")))
    addresses = stored(
        found.groupBy(F.col("_key").alias("key"), F.concat("host", "path").alias("address"), "verdict").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("held", F.pmod("key", F.lit(HELD_OUT)) == 0), "addresses")
    scored = stored(score_addresses(addresses), "scored-addresses")
    threshold = best_threshold(scored)
    known = addresses.where("not held and verdict is not null").select("verdict").distinct().count() == 2
    by_models = F.when((F.concat("host", "path") == "") | F.lit(not known) | (F.col("score") >= threshold), "allow").otherwise("block")
    return (found.join(scored.select(F.col("key").alias("_key"), "score"), "_key")
            .withColumn("verdict", F.coalesce("verdict", by_models)).drop("_key"))
