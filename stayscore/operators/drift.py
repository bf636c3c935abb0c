"""Exact two-sample distances between one baseline and any number of current periods.

The baseline is never replicated per period. Its distinct values are sorted once, together with those
of all periods, and each statistic is expressed as a sum or maximum over a period's own values. The
cost therefore scales with the size of the baseline plus the periods rather than with their product.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    signum,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from stayscore.functions.numeric import count_below, null_as_false, quantile_sketch
from stayscore.functions.p_values import chi_squared_tail, kolmogorov_tail
from stayscore.functions.structs import explode_records, record
from stayscore.operators.features import with_feature_placeholders
from stayscore.operators.frames import with_group_totals
from stayscore.operators.ordered import Ordering
from stayscore.schema import FEATURES, NUMERIC_FEATURES
from stayscore.session import materialize

# A feature has drifted at or above this distance, or below this p-value.
# A dataset has drifted when at least half of its features have.
DISTANCE_THRESHOLD = 0.1
SIGNIFICANCE = 0.05
MIN_DRIFTED_FEATURES = len(FEATURES) // 2
_MIN_DEVIATION = 0.001
_CHART_BINS = 10
# Two sketches of this resolution approximate the Kolmogorov-Smirnov distance to within 0.006.
_SKETCH_POINTS = 250
_SKETCH_ACCURACY = 2_000


def combine_value_counts(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Union the baseline and current value counts, renaming ``n`` to ``base`` and ``cur`` respectively."""
    return materialize(
        baseline.withColumnRenamed("n", "base")
        .unionByName(current.withColumnRenamed("n", "cur"), allowMissingColumns=True)
        .fillna(0, ["base", "cur"])
    )


def with_cumulative_counts(
    counts: DataFrame, period_cols: Sequence[str], key: str = "feature"
) -> DataFrame:
    """Add cumulative baseline and current counts per key to the output of ``combine_value_counts``.

    Adds running sums of ``base``, ``mass`` (baseline count times value) and, within each period,
    ``cur``. Also adds ``base_here``, the baseline count of the row's value. Keys without a
    baseline are dropped.
    """
    ordering = Ordering.fitted(counts, [key], ["value"])
    mass = when(col("base") > 0, col("base") * col("value")).otherwise(0.0)
    cumulative = ordering.running_sums(
        counts.withColumn("mass", mass), ["base", "mass"]
    )
    same_value_window = ordering.window().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    cumulative = cumulative.withColumn(
        "base_here", F.sum("base").over(same_value_window)
    )
    return (
        ordering.running_sums(cumulative, ["cur"], within=period_cols)
        .filter(col("base_total") > 0)
        .drop("_slice")
    )


def _aggregate_by_period(
    counts: DataFrame, group_cols: Sequence[str], **statistics: Column
) -> DataFrame:
    return (
        counts.filter(col("cur") > 0)
        .groupBy(*group_cols)
        .agg(
            F.max("base_total").alias("n_reference"),
            F.max("cur_total").alias("n_current"),
            *[statistic.alias(name) for name, statistic in statistics.items()],
        )
    )


def _unmatched_baseline() -> Column:
    """Return an aggregate that counts the baseline rows whose value does not occur in the period."""
    return F.max("base_total") - F.sum("base_here")


def kolmogorov_smirnov(cumulative: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Run the two-sample KS test. The largest gap between the CDFs lies at or just before a current value."""
    n, m = col("base_total"), col("cur_total")
    gap_at_value = col("cur_upto") / m - col("base_upto") / n
    gap_before_value = (col("base_upto") - col("base_here")) / n - (
        col("cur_upto") - col("cur")
    ) / m
    ks_stats = _aggregate_by_period(
        cumulative,
        group_cols,
        statistic=F.max(greatest(gap_at_value, gap_before_value)),
    )
    n = col("n_reference").cast("double")
    m = col("n_current")
    return _with_p_value(
        ks_stats, kolmogorov_tail(col("statistic") * sqrt(n * m / (n + m)))
    )


def chi_squared(
    baseline: DataFrame, current: DataFrame, period_cols: Sequence[str]
) -> DataFrame:
    """Run Pearson's chi-squared test of each period's value counts against the baseline, for categorical features.

    The baseline contains only valid categories, a handful per feature, so it is broadcast as one map per feature.
    """
    group_cols = [*period_cols, "feature"]
    category_counts = baseline.groupBy("feature").agg(
        map_from_entries(collect_list(struct("value", "n"))).alias("codes"),
        F.sum("n").alias("base_total"),
    )
    contingency_table = (
        with_group_totals(current, group_cols, ["value"], cur_total=(F.sum, "n"))
        .join(broadcast(category_counts), "feature")
        .withColumns(
            {"cur": col("n"), "base_here": zeroifnull(try_element_at("codes", "value"))}
        )
    )
    a, b, n, m = (
        col(name).cast("double")
        for name in ("base_here", "cur", "base_total", "cur_total")
    )
    test_stats = _aggregate_by_period(
        contingency_table,
        group_cols,
        statistic=F.sum(F.pow(a * m - b * n, 2) / (n * m * (a + b)))
        + _unmatched_baseline() * F.max(m / n),
        dof=(F.max(size("codes")) + count_if(a == 0) - 1).cast("int"),
    )
    return _with_p_value(test_stats, chi_squared_tail(col("statistic"), col("dof")))


def _with_p_value(test_stats: DataFrame, p_value: Column) -> DataFrame:
    return test_stats.withColumn("p_value", p_value).withColumn(
        "drifted", col("p_value") < SIGNIFICANCE
    )


def jensen_shannon(cumulative: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    """Compute the Jensen-Shannon distance (the square root of the divergence) between the value distributions."""
    p = col("base_here") / col("base_total")
    q = col("cur") / col("cur_total")
    divergence = F.sum(_divergence_term(p, q)) + math.log(
        2
    ) / 2 * _unmatched_baseline() / F.max("base_total")
    return _aggregate_by_period(
        cumulative,
        [*period_cols, "feature"],
        score=sqrt(greatest(divergence, lit(0.0))),
    )


def wasserstein(cumulative: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    """Compute the Wasserstein distance (the area between the CDFs), in baseline standard deviations.

    That area is the mean distance between equal ranks of the two samples. A current value x covers
    a range of baseline ranks. Let cost(r) be the summed distance from x of the baseline values
    between x's own rank and rank r, negated when r is the lower rank; the range then costs
    cost(end) - cost(start). Each endpoint needs the sum of the r lowest baseline values, which is looked
    up by sorting the endpoints together with the steps of the baseline CDF (an as-of join on rank).
    """
    value = col("value")
    rank = col("rank")
    n = col("base_total")
    baseline = cumulative.filter(col("base") > 0)
    cdf_steps = baseline.select(
        "feature",
        (col("base_upto") - col("base")).cast("double").alias("rank"),
        struct("base_upto", "mass_upto", "value").alias("step"),
    )
    endpoints = explode_records(
        record(rank=count.cast("double") * n / col("cur_total"), sign=sign)
        for count, sign in ((col("cur_upto") - col("cur"), -1), (col("cur_upto"), 1))
    )
    combined = (
        cumulative.filter(col("cur") > 0)
        .select("*", endpoints)
        .unionByName(cdf_steps, allowMissingColumns=True)
    )
    with_steps = Ordering.fitted(combined, ["feature"], ["rank"]).running_max(
        combined, "step"
    )

    rank_offset = rank - col("base_upto")
    mass_between = (
        col("step.mass_upto")
        - col("mass_upto")
        - (col("step.base_upto") - rank) * col("step.value")
    )
    cost = when(
        rank_offset != 0, signum(rank_offset) * (mass_between - value * rank_offset)
    ).otherwise(0.0)
    areas = _aggregate_by_period(
        with_steps, [*period_cols, "feature"], area=F.abs(F.sum(col("sign") * cost / n))
    )

    variance = F.sum(col("base") * F.pow(value - col("mass_total") / n, 2) / n)
    stddevs = baseline.groupBy("feature").agg(
        greatest(sqrt(variance), lit(_MIN_DEVIATION)).alias("deviation")
    )
    # Small enough to broadcast: one standard deviation per feature.
    joined = areas.join(broadcast(stddevs), "feature")
    return joined.withColumn("score", col("area") / col("deviation")).drop(
        "area", "deviation"
    )


def distances(counts: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    """Compute a drift ``score`` per period and feature: Wasserstein if numeric, Jensen-Shannon if categorical."""
    cumulative = materialize(with_cumulative_counts(counts, period_cols))
    numeric = cumulative.filter(_is_numeric())
    categorical = cumulative.filter(~_is_numeric())
    return wasserstein(numeric, period_cols).unionByName(
        jensen_shannon(categorical, period_cols)
    )


def two_sample_distances(counts: DataFrame) -> DataFrame:
    """Compute ``distances`` for a single current sample, given one row per feature and value with both counts.

    One sort is enough here, because each value ends one interval of the gap between the CDFs and
    starts the next. Every feature gets a row; its score is null if either sample is empty.
    """
    value = col("value")
    base = col("base")
    cur = col("cur")
    ordering = Ordering.fitted(counts, ["feature"], ["value"])
    cumulative = ordering.running_sums(
        counts.withColumn("mass", base * value), ["base", "cur", "mass"]
    )
    p = try_divide(base, "base_total")
    q = try_divide(cur, "cur_total")
    mean = try_divide("mass_total", "base_total")

    def cdf_gap(base_count: Column, cur_count: Column) -> Column:
        return F.abs(
            try_divide(base_count, "base_total") - try_divide(cur_count, "cur_total")
        )

    base_upto = col("base_upto")
    cur_upto = col("cur_upto")
    area = F.abs(
        F.sum(
            value
            * (cdf_gap(base_upto - base, cur_upto - cur) - cdf_gap(base_upto, cur_upto))
        )
    )
    stddev = greatest(sqrt(F.sum(p * F.pow(value - mean, 2))), lit(_MIN_DEVIATION))
    divergence = greatest(F.sum(_divergence_term(p, q)), lit(0.0))
    score = when(_is_numeric(), area / stddev).otherwise(sqrt(divergence))
    return (
        with_feature_placeholders(cumulative)
        .groupBy("feature")
        .agg(
            when(_is_numeric(), "wasserstein")
            .otherwise("jensen_shannon")
            .alias("test"),
            zeroifnull(F.sum(base)).alias("n_reference"),
            zeroifnull(F.sum(cur)).alias("n_current"),
            when((F.sum(base) > 0) & (F.sum(cur) > 0), score).alias("score"),
        )
    )


def binned_shares(counts: DataFrame) -> DataFrame:
    """Compute both samples' counts and proportions per category or numeric bin.

    Numeric features use ten equal-width bins, or a single bin if constant.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    feature_stats = counts.groupBy("feature").agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum("base").alias("n"),
        F.sum("cur").alias("m"),
    )
    normalized = zeroifnull(try_divide(value - low, high - low))
    bin_index = least(floor(normalized * _CHART_BINS), lit(_CHART_BINS - 1))

    def bin_edge(index: Column) -> Column:
        return when(_is_numeric(), low + (high - low) * index / _CHART_BINS).otherwise(
            value
        )

    # Small enough to broadcast: one row per feature.
    binned = counts.join(broadcast(feature_stats), "feature").withColumn(
        "bin", bin_index
    )
    all_bins = explode(sequence(lit(0), lit(_CHART_BINS - 1)))
    empty_bins = feature_stats.filter(_is_numeric()).withColumns(
        {"bin": all_bins, "base": lit(0), "cur": lit(0)}
    )
    return (
        binned.unionByName(empty_bins, allowMissingColumns=True)
        .groupBy(
            "feature",
            bin_edge(col("bin")).alias("bin_low"),
            bin_edge(col("bin") + 1).alias("bin_high"),
        )
        .agg(
            F.sum("base").alias("n_reference"),
            F.sum("cur").alias("n_current"),
            try_divide(F.sum("base"), F.max("n")).alias("reference_share"),
            try_divide(F.sum("cur"), F.max("m")).alias("current_share"),
        )
    )


def _is_numeric() -> Column:
    return col("feature").isin(*NUMERIC_FEATURES)


def _divergence_term(p: Column, q: Column) -> Column:
    """Return the Jensen-Shannon divergence term for a value with proportions ``p`` and ``q``."""
    return (
        sum(
            when(share > 0, share * log(2 * share / (p + q))).otherwise(0.0)
            for share in (p, q)
        )
        / 2
    )


def with_drift_flags(scores: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    """Add ``drifted`` per feature and ``dataset_drift`` per period. Expects one row per period and feature."""
    drifted = null_as_false(col("score") >= DISTANCE_THRESHOLD)
    n_drifted = count_if(drifted).over(Window.partitionBy(*period_cols))
    return scores.withColumns(
        {"drifted": drifted, "dataset_drift": n_drifted >= MIN_DRIFTED_FEATURES}
    )


def sketched_ks_distance(
    baseline: DataFrame, current: DataFrame, period_cols: Sequence[str]
) -> DataFrame:
    """Approximate each numeric feature's Kolmogorov-Smirnov distance from evenly spaced quantiles of both samples."""

    def build_sketches(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        quantiles = {
            name: quantile_sketch(name, _SKETCH_POINTS, _SKETCH_ACCURACY)
            for name in NUMERIC_FEATURES
        }
        features = array(
            *[
                record(feature=name, points=quantiles[name].cast("array<double>"))
                for name in quantiles
            ]
        )
        sketches = df.groupBy(*group_cols).agg(
            F.count("*").alias("n"), features.alias("features")
        )
        return sketches.filter(col("n") > 0).select(
            *group_cols, "n", inline("features")
        )

    expected = build_sketches(baseline, []).select(
        "feature", col("points").alias("expected")
    )
    observed = build_sketches(current, period_cols).withColumnsRenamed(
        {"n": "n_current", "points": "observed"}
    )

    def cdf_gap(point: Column, index: Column) -> Column:
        gap_at_point = (
            index
            + 1
            - count_below(col("expected"), _SKETCH_POINTS, point, or_equal=True)
        )
        return greatest(
            gap_at_point, count_below(col("expected"), _SKETCH_POINTS, point) - index
        )

    distance = array_max(transform("observed", cdf_gap)) / _SKETCH_POINTS
    # Small enough to broadcast: one fixed-size sketch per feature.
    joined = observed.join(broadcast(expected), "feature")
    return joined.select(
        *period_cols, "feature", "n_current", distance.alias("ks_distance")
    )
