"""Mix data sources into a single training order according to a curriculum.

A schedule gives a source's weight at evenly spaced points from the start (0) to the end (1) of training, with linear
interpolation between them. Its integral determines how many words the source contributes, and its shape determines when.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import let, cumulative_sum
from martwright.llm.corpus import pack_rows, unpack_rows, word_count
from martwright.llm.offsets import compute_group_offsets
from martwright.operators.joins import join_dimension
from martwright.sources.scratch import materialize_to_parquet

# Mean weights are 5, 2 and 1. The mix shifts from high-weight towards low-weight sources as training progresses.
DEFAULT_WEIGHT_SCHEDULES = ((6.5, 5.0, 3.5), (1.25, 2.0, 2.75), (0.25, 1.0, 1.75))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_WEIGHT_SCHEDULES
) -> DataFrame:
    """Assign schedules round-robin to the sources in ``docs``, ordered by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return (
        docs.select("source")
        .distinct()
        .select(
            "source", schedule_array[source_index % len(schedules)].alias("schedule")
        )
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``positions``.

    ``schedules`` has one row per ``source``, with the weights in the ``schedule`` array. A budget of ``share``
    times the corpus word count is allocated to sources by mean weight. Each target is capped at ``max_epochs``
    times the source's size, and the excess is redistributed to the other sources by weight.

    Each source cycles through its documents in a seeded order. A document is sampled each time its midpoint falls
    within the target, so a source deviates from its target by at most half a document. ``positions`` lists the
    training progress values, from 0 to 1, at which the source's cumulative demand reaches those midpoints.

    A null source is treated like any other. Documents without words, and sources with a missing or all-zero
    schedule, are never sampled. Negative weights or multiple schedules for one source raise an error.
    """
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    offsets = compute_group_offsets(
        pack_rows(
            docs, origin=_source_join_key(), ticket=shuffle_key, size=word_count()
        ),
        ["origin"],
    )
    sources = materialize_to_parquet(
        _compute_source_targets(offsets.totals, schedules, share, max_epochs)
    )

    size = F.col("size")
    total = F.col("total")
    target = F.col("target")
    midpoints = F.array(
        *(epoch * total + F.col("offset") + size / 2 for epoch in range(max_epochs))
    )
    sampled = F.filter(midpoints, lambda midpoint: (midpoint < target) & (size > 0))
    positions = F.transform(
        sampled,
        lambda midpoint: _schedule_inverse_cdf(
            F.col("schedule"), F.col("demand"), midpoint / target
        ),
    )
    planned = join_dimension(offsets.rows, sources, "origin", "inner")
    return unpack_rows(
        planned, size=size, source_size=total, target=target, positions=positions
    )


def build_training_order(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row for each time ``plan_mix`` samples a document, range-sorted by training position."""
    rows = pack_rows(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
    planned = plan_mix(rows, schedules, share, max_epochs, seed)
    return unpack_rows(
        planned.select("row", "source", F.explode("positions").alias("at")).orderBy(
            "at", "source"
        )
    )


def _source_join_key() -> Column:
    """Build a non-null join key from the source, so that joins can reuse partitioning on it."""
    return F.coalesce(F.concat(F.lit(":"), F.col("source")), F.lit(""))


def _compute_source_targets(
    totals: DataFrame, schedules: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return each source's ``total``, ``target``, ``schedule`` and cumulative ``demand`` at each schedule point.

    Targets are allocated by water-filling: each is the lesser of the source's cap and its weight times a common
    level. Sources saturate in order of cap-to-weight ratio. Each source gives a candidate level by assuming that only
    the preceding sources are saturated, and the true level is the maximum. The windows hold one row per source.
    """
    is_valid = (F.count("*") == 1) & F.forall(
        F.first("schedule"), lambda weight: weight >= 0
    )
    validation_error = F.raise_error(
        "A source needs one schedule, and no weight in it may be negative."
    )
    validated = F.when(is_valid, F.first("schedule")).otherwise(validation_error)
    source_schedules = schedules.groupBy(_source_join_key().alias("origin")).agg(
        validated.cast("array<double>").alias("schedule")
    )
    constant_schedule = F.array_repeat(F.coalesce(F.get("schedule", 0), F.lit(0.0)), 2)
    sources = (
        totals.join(source_schedules, "origin", "left")
        .withColumn(
            "schedule",
            F.when(F.size("schedule") > 1, F.col("schedule")).otherwise(
                constant_schedule
            ),
        )
        .withColumn("demand", _integrate_schedule(F.col("schedule")))
        .withColumn("weight", F.element_at("demand", -1) / (F.size("schedule") - 1))
    )

    weight = F.col("weight")
    cap = F.col("total") * float(max_epochs)
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "origin"
    )
    global_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    saturated_words = F.zeroifnull(
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    candidate_level = F.when(
        weight > 0,
        (share * F.sum("total").over(global_window) - saturated_words)
        / remaining_weight,
    )
    target = F.least(cap, weight * F.zeroifnull(F.max("level").over(global_window)))
    return sources.withColumn("level", candidate_level).select(
        "origin", "total", "schedule", "demand", target.alias("target")
    )


def _integrate_schedule(schedule: Column) -> Column:
    """Compute the cumulative trapezoidal integral of a schedule, with unit spacing between points."""
    return cumulative_sum(
        F.transform(
            schedule,
            lambda weight, index: F.zeroifnull(
                (F.get(schedule, index - 1) + weight) / 2
            ),
        ),
        "double",
    )


def _schedule_inverse_cdf(schedule: Column, demand: Column, fraction: Column) -> Column:
    """Return the training position at which a schedule reaches ``fraction`` of its area, for 0 < fraction < 1."""
    area = fraction * F.element_at(demand, -1)

    def solve_in_segment(segment: Column) -> Column:
        weight = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        remaining_area = area - demand[segment]
        # Solve weight * t + slope * t**2 / 2 = remaining_area, using the form that also holds for a zero slope.
        t = (
            2
            * remaining_area
            / (
                weight
                + F.sqrt(
                    F.greatest(weight * weight + 2 * slope * remaining_area, F.lit(0.0))
                )
            )
        )
        return (segment + F.least(t, F.lit(1.0))) / (F.size(schedule) - 1)

    return let(
        F.size(F.filter(demand, lambda cumulative_area: cumulative_area < area)) - 1,
        solve_in_segment,
    )
