"""Cutoffs with a guaranteed limit on false rejections (Angelopoulos et al., "Learn then Test", 2021).

For each stratum and each candidate cutoff, an exact binomial test on labelled holdout rows tries to refute that the
cutoff rejects more than ``risk`` of the clean rows. The error probability is divided among the strata (Bonferroni).
Within a stratum the p-values rise as the cutoff tightens, so the candidates form a fixed-sequence test, and any
choice among those that pass keeps the guarantee. Built-in functions only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerload.session import materialize


def binomial_cdf(successes: Column, trials: Column, chance: float) -> Column:
    """The probability of at most so many successes, summed term by term in logarithms so that nothing underflows."""
    log_odds = math.log(chance / (1 - chance))

    def add_term(state: Column, count: Column) -> Column:
        term = state["term"] + F.log((trials - count + 1) / count) + log_odds
        total = F.greatest(term, state["total"]) + F.log1p(
            F.exp(-F.abs(term - state["total"]))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    none = trials * math.log1p(-chance)
    counts = F.slice(F.sequence(F.lit(0), successes), 2, successes.cast("int"))
    return F.exp(
        F.aggregate(
            counts, F.struct(none.alias("term"), none.alias("total")), add_term
        )["total"]
    )


def select_certified_cutoffs(
    holdout: DataFrame,
    candidates: Sequence[float],
    risk: float,
    confidence: float,
    pool_sparse: bool,
) -> DataFrame:
    """Choose a cutoff per stratum from rows of ``stratum``, ``severity`` and ``clean``; rows above it are rejected.

    With probability ``confidence``, all chosen cutoffs at once reject at most ``risk`` of their clean rows. Of the
    certified candidates, the one that misjudges the fewest labelled rows is taken, and of several such the middle one.

    Strata with too few clean labels to certify anything are tested together if ``pool_sparse`` is set; the guarantee
    then holds for them as a whole. Returns ``stratum``, ``guarantee`` ("stratum" or "pool"), ``cutoff``, ``p_value``,
    ``n_clean`` and ``clean_rejected``. A stratum without a certified cutoff has no row.
    """
    clean = F.col("clean")
    rejected = F.col("severity") > F.col("cutoff")
    tried = holdout.withColumn(
        "cutoff", F.explode(F.lit([float(cutoff) for cutoff in candidates]))
    )
    tallies = {
        "n_clean": clean,
        "clean_rejected": clean & rejected,
        "bad_kept": ~clean & ~rejected,
    }
    counts = materialize(
        tried.groupBy("stratum", "cutoff").agg(
            *(F.count_if(c).alias(n) for n, c in tallies.items())
        )
    )

    level = (1 - confidence) / max(counts.select("stratum").distinct().count(), 1)
    sparse = F.lit(pool_sparse) & (
        F.col("n_clean") < math.log(level) / math.log1p(-risk)
    )
    guarantee = F.when(sparse, "pool").otherwise("stratum").alias("guarantee")
    counts = counts.withColumn(
        "family", F.struct(guarantee, F.when(~sparse, F.col("stratum")).alias("name"))
    )

    # With more rejections than the risk allows on average, the test cannot pass.
    hopeful = F.col("clean_rejected") < F.col("n_clean") * risk
    p_value = F.when(
        hopeful, binomial_cdf(F.col("clean_rejected"), F.col("n_clean"), risk)
    )
    errors = F.col("clean_rejected") + F.col("bad_kept")
    best = (
        counts.groupBy("family", "cutoff")
        .agg(*(F.sum(name).alias(name) for name in tallies))
        .withColumn("p_value", p_value)
        .filter(F.col("p_value") <= level)
        .withColumn(
            "place", F.rank().over(Window.partitionBy("family").orderBy(errors))
        )
        .filter("place = 1")
        .groupBy("family")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("cutoff", "p_value", "n_clean", "clean_rejected")
                )
            ).alias("tied")
        )
        .withColumn("chosen", F.get("tied", (F.size("tied") / 2).cast("int")))
    )
    members = counts.select("stratum", "family").distinct()
    return members.join(best, "family").select(
        "stratum", "family.guarantee", "chosen.*"
    )
