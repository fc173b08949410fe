"""Mixing sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998). Built-in functions only.

A source that should give 1.4 times its words gives each document once, and a second time with probability 0.4.
Drawing these independently would miss the target by chance. Instead two undecided documents at a time trade their
expected extra words until one of them is wholly in or out. The trade is fair to both and keeps their sum. Small
groups are settled side by side, and the one undecided document of each moves up a tree until a source has one left.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerload.llm.frames import (
    Store,
    scratch_tables,
    unique_column_name,
    unit_hash,
    split_words,
)
from layerload.session import materialize


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Give the listed sources these weights, and all others none."""
    listed = [
        F.when(F.col("source").eqNullSafe(F.lit(name)), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*listed, F.lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Deal the weights out, over and over, to the sources in code point order with null last."""
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(
        weights
    )
    return F.get(F.lit([float(weight) for weight in weights]), turn)


@dataclass(frozen=True)
class SourceMixer:
    """Resamples a corpus so that its sources share ``volume`` times its words by ``weights``.

    ``weights`` is an expression over a table with one row per ``source``. No source gives more than ``max_repeats``
    times its words; what it cannot give is shared among the others by weight. The last undecided document of a source
    is rounded to the nearer side, so the source misses its target by at most half of that document. With
    ``draw_last`` it is drawn instead, which makes every document's expected copies exact and doubles that bound.

    The result depends on the rows and the seed alone. Null is a source, and an id, like any other. A text without
    words, or null, has size 0 and is never taken. Rows equal in id, source and text are decided together and get the
    same number of copies. An empty table gives no rows, and other columns play no part.
    """

    weights: Column
    volume: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    draw_last: bool = False
    fan_in: int = 64
    doc_id: str = "doc_id"
    source: str = "source"
    text: str = "text"

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("a node of the tree must combine at least two documents")

    def plan(self, docs: DataFrame) -> DataFrame:
        """Per row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, ``copies``."""
        return self._decisions(docs).drop("unit")

    def mix(self, docs: DataFrame) -> DataFrame:
        """The rows with all their columns, each as often as the plan says."""
        unit = unique_column_name(docs, "unit")
        copies = unique_column_name(docs, "copies")
        taken = (
            self._decisions(docs)
            .filter("copies > 0")
            .select("unit", "copies")
            .distinct()
        )
        joined = docs.withColumn(unit, self._unit()).join(
            materialize(taken).toDF(unit, copies), unit
        )
        return joined.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).drop(
            unit, copies
        )

    def _unit(self) -> Column:
        return F.xxhash64(self.doc_id, self.source, F.isnull(self.source), self.text)

    def _decisions(self, docs: DataFrame) -> DataFrame:
        sizes = materialize(
            docs.select(
                F.col(self.doc_id).alias("doc_id"),
                F.col(self.source).alias("source"),
                F.size(split_words(F.col(self.text))).cast("long").alias("size"),
                self._unit().alias("unit"),
            )
        )
        sources = materialize(self._targets(sizes)).withColumnRenamed("source", "name")
        rows = sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))
        most_leaves = sources.agg(F.max("leaves")).first()[0] or 1
        with scratch_tables(docs.sparkSession) as store:
            rounded_up = materialize(
                self._round(rows, most_leaves, store).withColumn("extra", F.lit(1))
            )
        copies = F.when(
            F.col("size") > 0, F.floor("rate") + F.coalesce("extra", F.lit(0))
        ).otherwise(0)
        return rows.join(rounded_up, "unit", "left").select(
            "unit",
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            copies.cast("int").alias("copies"),
        )

    def _targets(self, sizes: DataFrame) -> DataFrame:
        """Each source's target, from one row per source.

        Sources reach their limit in the order of size over weight. Supposing that those before a given one are at
        their limit gives some number of words per unit of weight for the rest; the true number is the largest of them.
        """
        totals = sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / self.fan_in).alias("leaves"),
        )
        weight = F.col("weight")
        limit = F.col("source_size") * float(self.max_repeats)
        in_order = Window.orderBy(
            F.try_divide(limit, weight).asc_nulls_last(), "source"
        )
        everything = in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        given_before = F.sum(limit).over(in_order) - limit
        weight_left = (
            F.sum(weight).over(everything) - F.sum(weight).over(in_order) + weight
        )
        words_left = (
            F.sum("source_size").over(everything) * float(self.volume) - given_before
        )
        return (
            totals.withColumn("weight", self.weights)
            .withColumn(
                "level", F.when(weight > 0, words_left / weight_left).otherwise(0.0)
            )
            .withColumn(
                "target", F.least(limit, F.max("level").over(everything) * weight)
            )
            .withColumn(
                "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
            )
            .drop("weight", "level")
        )

    def _round(self, rows: DataFrame, nodes: int, store: Store) -> DataFrame:
        """The units that get one copy more than the whole part of their source's rate."""
        fraction = F.col("rate") % 1
        leaf = F.floor(unit_hash(F.lit(self.seed), "unit") * F.col("leaves"))
        undecided = (
            rows.filter((fraction > 0) & (F.col("size") > 0))
            .groupBy("source", leaf.alias("node"), "unit", fraction.alias("fraction"))
            .agg(F.sum("size").cast("double").alias("size"))
            .select(
                "source",
                "node",
                F.struct("size", "unit", F.expr("size * fraction AS mass")).alias(
                    "open"
                ),
            )
        )
        winners = []
        while True:
            # Large documents trade first, so that the one left over tends to be small.
            groups = undecided.groupBy("source", "node").agg(
                F.sort_array(F.collect_list("open"), False).alias("all")
            )
            start = F.struct(
                F.col("all")[0].alias("open"),
                F.array().cast("array<long>").alias("won"),
            )
            outcome = F.aggregate(F.slice("all", 2, F.size("all")), start, self._trade)
            settled = store(groups.select("source", "node", outcome.alias("outcome")))
            winners.append(settled.select(F.explode("outcome.won").alias("unit")))
            undecided = settled.select(
                "source",
                F.floor(F.col("node") / self.fan_in).alias("node"),
                "outcome.open",
            )
            if nodes == 1:
                break
            nodes = -(-nodes // self.fan_in)
        bar = (
            unit_hash(F.lit("last"), F.lit(self.seed), "unit")
            if self.draw_last
            else F.lit(0.5)
        )
        last = (
            undecided.select("open.*")
            .filter(F.col("mass") > bar * F.col("size"))
            .select("unit")
        )
        return reduce(DataFrame.union, winners, last).distinct()

    def _trade(self, state: Column, rival: Column) -> Column:
        """Move mass to one of two documents until it is full or the other is empty, at odds that favour neither."""
        held = state["open"]
        mass = held["mass"] + rival["mass"]
        most = F.least(held["size"], mass)
        least = F.greatest(mass - rival["size"], F.lit(0.0))
        draw = unit_hash(F.lit(self.seed), held["unit"], rival["unit"])

        def towards(gainer: Column, giver: Column) -> Column:
            filled = F.struct(
                giver.withField("mass", mass - gainer["size"]).alias("open"),
                F.array_append(state["won"], gainer["unit"]).alias("won"),
            )
            emptied = F.struct(
                gainer.withField("mass", mass).alias("open"), state["won"].alias("won")
            )
            return F.when(mass >= gainer["size"], filled).otherwise(emptied)

        held_gains = draw * (most - least) < held["mass"] - least
        return F.when(held_gains, towards(held, rival)).otherwise(towards(rival, held))
