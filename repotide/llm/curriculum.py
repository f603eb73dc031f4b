"""Mix sources by weights that change during training, with built-in functions only.

A schedule defines each source's weight at points between time 0, the start of training, and 1, its end, with linear
interpolation in between. The integral of a source's weight determines its share of the token budget, and the
integral up to a given time determines how many of its tokens should have been used by then. Inverting that
integral gives each document its position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.llm.corpus import (
    let,
    materialize_to_storage,
    text_key,
    row_as_struct,
    text_or_empty,
    word_count,
)
from repotide.operators.joins import null_safe_join
from repotide.operators.windows import with_global_row_number
from repotide.sources.folders import read_with_inferred_schema

# Weights at the start and at the end of training. They average 5, 2 and 1, and the mix grows more skewed over time.
RAMPS = ((4.0, 6.0), (2.5, 1.5), (1.5, 0.5))


def build_ramp_schedule(
    docs: DataFrame, ramps: Sequence[tuple[float, float]] = RAMPS
) -> DataFrame:
    """Build a schedule that assigns ramps round-robin to the sources of `docs`, sorted by code point with nulls last."""
    ranked = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    ramp = F.lit([[float(weight) for weight in ramp] for ramp in ramps])[
        (F.col("rank") - 1) % len(ramps)
    ]
    return ranked.select("source", F.posexplode(ramp).alias("time", "weight"))


class Curriculum:
    """A training data mix of `docs`, defined by a `schedule` of `source`, `time` and `weight`.

    `size` is a document's token count, by default its word count. The budget is `budget_share` of the total size. A
    source's target is capped at `max_epochs` times its size, and the excess is redistributed to the others by
    weight. Each source is read in the same order every epoch, and a document is selected if its midpoint is within
    the target, so a source misses its target by at most half a document. Documents are ordered by a hash of `seed`
    and `identity`, by default the id plus the text if present, so duplicate or null ids do not cause skew.

    Null is treated as a regular source. Sources without positive weight and documents of size 0 or null are never
    selected. Duplicate rows are separate documents. Schedule rows with a null time or weight are ignored, negative
    weights are clamped to 0, and weights given for the same time are averaged.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedule: DataFrame,
        size: Column | None = None,
        budget_share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
        identity: Column | None = None,
    ) -> None:
        size = (
            word_count(text_or_empty())
            if size is None
            else F.greatest(size.cast("bigint"), F.lit(0))
        )
        if identity is None:
            identity = text_key() if "text" in docs.columns else F.col("doc_id")
        # Split each source into blocks by the top bits of the sort key, so a hot source never lands in a single task.
        block_bits = (
            8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ).bit_length()
        sort_key = F.xxhash64(identity, F.lit(seed))
        self._rows = docs.select(
            row_as_struct(),
            F.struct("source").alias("origin"),
            F.shiftright(sort_key, 64 - block_bits).alias("block"),
            sort_key.alias("order"),
            size.alias("size"),
        )
        self._blocks = materialize_to_storage(
            self._rows.groupBy("origin", "block").agg(F.sum("size").alias("block_size"))
        )
        source_sizes = self._blocks.groupBy("origin").agg(
            F.sum("block_size").alias("source_size")
        )
        sources = materialize_to_storage(
            source_sizes.join(_integrate_weights(schedule), "origin", "left").fillna(
                {"weight": 0.0}
            )
        )
        self._sources = sources.withColumn(
            "target", _compute_capped_targets(sources, budget_share, max_epochs)
        )

    def targets(self) -> DataFrame:
        """Return `source`, `source_size`, `weight` (integrated over time) and `target` for each source with documents."""
        return self._sources.select("origin.source", "source_size", "weight", "target")

    def plan(self) -> DataFrame:
        """Return one row per document use, in training order: `position` (0 to 1), `epoch`, `size` and the input `row`."""
        source_window = (
            Window.partitionBy("origin")
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        blocks = self._blocks.withColumn(
            "before", F.sum("block_size").over(source_window) - F.col("block_size")
        )
        sort_columns = ["order", "row.doc_id", "size"]
        block_window = (
            Window.partitionBy("origin", "block")
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        with_offsets = self._rows.join(
            blocks.join(self._sources, "origin"), ["origin", "block"]
        )
        with_offsets = with_offsets.withColumn(
            "middle",
            F.col("before") + F.sum("size").over(block_window) - F.col("size") / 2,
        )

        n_epochs = F.ceil(
            F.try_divide(F.col("target") - F.col("middle"), "source_size")
        )
        epochs = F.when(
            (F.col("size") > 0) & (n_epochs > 0), F.sequence(F.lit(0), n_epochs - 1)
        )
        with_epochs = with_offsets.withColumn("epoch", F.explode(epochs))
        cumulative_weight = (
            (F.col("middle") + F.col("epoch") * F.col("source_size"))
            / F.col("target")
            * F.col("weight")
        )
        with_positions = with_epochs.withColumn(
            "position", _invert_weight_integral(cumulative_weight)
        )
        return with_positions.orderBy(
            "position", "origin", "epoch", *sort_columns
        ).select("position", "epoch", "size", "row")

    def documents(self) -> DataFrame:
        """Return the rows of `docs` in training order, repeated once per use."""
        return self.plan().select("row.*")


def _integrate_weights(schedule: DataFrame) -> DataFrame:
    """Return each `origin`'s integrated `weight` and positive-area `segments`, each with the total area `before` it."""
    knots = (
        schedule.dropna(subset=["time", "weight"])
        .groupBy(
            F.struct("source").alias("origin"),
            F.col("time").cast("double").alias("time"),
        )
        .agg(
            F.avg(F.greatest(F.col("weight").cast("double"), F.lit(0.0))).alias("level")
        )
    )
    source_window = Window.partitionBy("origin").orderBy("time")
    duration, weight_delta = (
        F.lead(name).over(source_window) - F.col(name) for name in ("time", "level")
    )
    segments = knots.withColumns(
        {
            "slope": weight_delta / duration,
            "area": (F.col("level") + weight_delta / 2) * duration,
        }
    )
    segments = segments.filter("area > 0").withColumn(
        "through", F.sum("area").over(source_window)
    )
    preceding_area = F.lag("through", default=0.0).over(source_window)
    return (
        segments.withColumn("before", preceding_area)
        .groupBy("origin")
        .agg(
            F.max("through").alias("weight"),
            F.sort_array(
                F.collect_list(F.struct("time", "before", "level", "slope"))
            ).alias("segments"),
        )
    )


def _compute_capped_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> Column:
    """Compute source targets by water-filling: raise the tokens per unit weight until no more sources hit their cap."""
    cap = F.col("source_size").cast("double") * max_epochs
    rate = 0.0
    while True:
        is_capped = cap <= rate * F.col("weight")
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        # Decimal sums are order-independent, which keeps the targets deterministic across runs.
        uncapped_weight = F.sum(
            F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))
        ).cast("double")
        next_rate = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return F.least(cap, rate * F.col("weight"))
        rate = next_rate


def _invert_weight_integral(area: Column) -> Column:
    """Return the time at which the weight integral reaches `area`, by solving a quadratic within one segment."""

    def solve_in_segment(segment: Column) -> Column:
        remaining_area = area - segment["before"]
        start_weight = segment["level"]
        weight_at_root = F.sqrt(
            F.greatest(
                start_weight * start_weight + 2 * segment["slope"] * remaining_area,
                F.lit(0.0),
            )
        )
        return segment["time"] + 2 * remaining_area / (start_weight + weight_at_root)

    return let(
        F.element_at(
            F.filter("segments", lambda segment: segment["before"] < area), -1
        ),
        solve_in_segment,
    )


def run_curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, its source's size and target, its total words used (`taken`) and first position."""
    docs = read_with_inferred_schema(spark, folder, "documents")
    doc_sizes = docs.select(
        "doc_id", "source", text_key(), word_count(text_or_empty()).alias("size")
    )
    doc_sizes = materialize_to_storage(
        doc_sizes.withColumn("number", F.monotonically_increasing_id())
    )
    curriculum = Curriculum(
        doc_sizes, build_ramp_schedule(doc_sizes), F.col("size"), identity=F.col("key")
    )
    usage = materialize_to_storage(curriculum.plan()).groupBy(
        F.col("row.number").alias("number")
    )
    usage = usage.agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    report = null_safe_join(
        doc_sizes.join(usage, "number", "left").fillna({"taken": 0}),
        curriculum.targets(),
        ["source"],
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_position"
    )
