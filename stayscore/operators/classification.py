"""Binary classification metrics, computed per group from the ``churn`` and ``probability`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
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
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from stayscore.functions.numeric import quantile_sketch, ratio_or_zero
from stayscore.functions.structs import explode_records, alias_columns, record
from stayscore.operators.frames import with_group_totals
from stayscore.operators.ordered import Ordering
from stayscore.schema import DECISION_THRESHOLD

# Probabilities are clipped this far from 0 and 1, so a confident but wrong prediction has a finite log loss.
LOSS_EPSILON = 2.0**-52
HISTOGRAM_BINS = 50
CONFUSION_CELLS = ("tp", "fp", "fn", "tn")
# Metrics compared between the training and validation sets.
OVERFIT_MEASURES = ("f1", "accuracy", "roc_auc")
# Quantiles per class sketch, which keeps the ROC-AUC error below 0.0013.
_SKETCH_POINTS = 1_000
_SKETCH_ACCURACY = 10_000


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a probability in [0, 1]."""
    return scores.filter(col("churn").isin(0, 1) & col("probability").between(0, 1))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the harmonic mean of precision and recall, or 0 where it is undefined."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def confusion_counts(
    positive: Column | None = None, negative: Column | None = None
) -> dict[str, Column]:
    """Build tp, fp, fn and tn aggregates over individual rows or pre-aggregated positive and negative counts."""
    positive = col("churn") if positive is None else positive
    negative = 1 - positive if negative is None else negative
    predicted = col("probability") > DECISION_THRESHOLD
    cells = [
        when(condition, count)
        for condition in (predicted, ~predicted)
        for count in (positive, negative)
    ]
    return {
        name: zeroifnull(F.sum(cell))
        for name, cell in zip(CONFUSION_CELLS, cells, strict=True)
    }


def confusion_matrix(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's confusion matrix as the columns tp, fp, fn and tn."""
    return scores.groupBy(*group_cols).agg(*alias_columns(confusion_counts()))


def confusion_measures() -> dict[str, Column]:
    """Return expressions for the metrics derived from the tp, fp, fn and tn columns."""
    tp, fp, fn, tn = (col(name).cast("double") for name in CONFUSION_CELLS)
    sensitivity = try_divide(tp, tp + fn)
    specificity = try_divide(tn, tn + fp)
    determinant = tp * tn - fp * fn
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": f1_score(tp, fp, fn),
        "balanced_accuracy": coalesce(
            (sensitivity + specificity) / 2, sensitivity, specificity
        ),
        "mcc": ratio_or_zero(
            determinant, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
        ),
        "kappa": try_divide(
            2 * determinant, (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
        ),
    }


def losses(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count, Brier score and log loss per group."""
    probability = col("probability")
    true_class_probability = when(col("churn") == 1, probability).otherwise(
        1 - probability
    )
    clipped = least(
        greatest(true_class_probability, lit(LOSS_EPSILON)), lit(1 - LOSS_EPSILON)
    )
    return scores.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        avg(F.pow(probability - col("churn"), 2)).alias("brier_score"),
        avg(-log(clipped)).alias("log_loss"),
    )


def counts_by_threshold(
    scores: DataFrame, group_cols: Sequence[str], ordering: Ordering | None = None
) -> DataFrame:
    """Count ``pos`` and ``neg`` rows per distinct probability, with cumulative sums in descending score order."""
    ordering = ordering or Ordering.fitted(
        scores, group_cols, ["probability"], descending=True
    )
    score_counts = scores.groupBy(*group_cols, "probability").agg(
        count_if(col("churn") == 1).alias("pos"),
        count_if(col("churn") == 0).alias("neg"),
    )
    return ordering.running_sums(score_counts, ["pos", "neg"])


def curve_points(threshold_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall points from ``counts_by_threshold``, flagging scores >= each threshold."""
    tp = col("pos_upto")
    fp = col("neg_upto")
    positives = col("pos_total")
    return threshold_counts.select(
        *group_cols,
        col("probability").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, positives).alias("tpr"),
        try_divide(fp, "neg_total").alias("fpr"),
        (tp + fp).alias("n_flagged"),
        (tp / (tp + fp)).alias("precision"),
        coalesce(try_divide(tp, positives), lit(1.0)).alias("recall"),
        f1_score(tp, fp, positives - tp).alias("f1"),
    )


def ranking(threshold_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute class sizes, confusion counts, exact ROC-AUC and average precision from ``counts_by_threshold``.

    Tied scores count as half in the ROC-AUC.
    """
    pos = col("pos")
    neg = col("neg")
    tp = col("pos_upto")
    fp = col("neg_upto")
    return threshold_counts.groupBy(*group_cols).agg(
        zeroifnull(F.sum(pos)).alias("n_positive"),
        zeroifnull(F.sum(neg)).alias("n_negative"),
        *alias_columns(confusion_counts(pos, neg)),
        try_divide(
            F.sum(neg * (tp - pos / 2)), F.sum(pos).cast("double") * F.sum(neg)
        ).alias("roc_auc"),
        ratio_or_zero(F.sum(pos * (tp / (tp + fp))), F.sum(pos)).alias(
            "average_precision"
        ),
    )


def quality(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ranking and confusion matrix metrics from a single aggregation of the scores."""
    return ranking(counts_by_threshold(scores, group_cols), group_cols).withColumns(
        confusion_measures()
    )


def sketched_roc_auc(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Approximate ROC-AUC from evenly spaced quantiles of the two classes. Only the sketches are shuffled.

    Unlike fixed-width bins, quantiles keep their resolution where scores are concentrated.
    """

    def sketch_class(churn: int) -> Column:
        class_scores = when(col("churn") == churn, col("probability"))
        return record(
            churn=churn,
            points=quantile_sketch(class_scores, _SKETCH_POINTS, _SKETCH_ACCURACY),
        )

    sketches = scores.groupBy(*group_cols).agg(
        count_if(col("churn") == 1).alias("churned"),
        count_if(col("churn") == 0).alias("retained"),
        array(sketch_class(0), sketch_class(1)).alias("classes"),
    )
    keys = [*group_cols, "churned", "retained"]
    by_class = sketches.select(*keys, inline("classes"))
    quantiles = by_class.select(*keys, "churn", explode("points").alias("probability"))
    metrics = ranking(
        counts_by_threshold(
            quantiles, keys, Ordering(keys, ["probability"], descending=True)
        ),
        keys,
    )
    return metrics.select(
        *group_cols,
        col("churned").alias("n_positive"),
        col("retained").alias("n_negative"),
        "roc_auc",
    )


def histogram(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count scores in equal-width bins between each group's min and max probability, including empty bins."""
    probability = col("probability")
    low = col("low")
    high = col("high")
    score_counts = scores.groupBy(*group_cols, "probability").count()
    with_bounds = with_group_totals(
        score_counts,
        group_cols,
        ["probability"],
        low=(F.min, "probability"),
        high=(F.max, "probability"),
    )
    normalized = coalesce(try_divide(probability - low, high - low), lit(0.5))
    bin_index = least(floor(normalized * HISTOGRAM_BINS), lit(HISTOGRAM_BINS - 1)).cast(
        "int"
    )
    bin_counts = with_bounds.groupBy(
        *group_cols, "low", "high", bin_index.alias("bin")
    ).agg(F.sum("count").alias("count"))
    count_maps = bin_counts.groupBy(*group_cols, "low", "high").agg(
        map_from_entries(collect_list(struct("bin", "count"))).alias("filled")
    )
    margin = when(low == high, 0.5).otherwise(0.0)

    def bin_edge(index: Column) -> Column:
        return low - margin + (high - low + 2 * margin) * index / HISTOGRAM_BINS

    bins = count_maps.withColumn(
        "bin", explode(sequence(lit(0), lit(HISTOGRAM_BINS - 1)))
    )
    return bins.select(
        *group_cols,
        "bin",
        bin_edge(col("bin")).alias("bin_low"),
        bin_edge(col("bin") + 1).alias("bin_high"),
        zeroifnull(try_element_at("filled", "bin")).alias("n"),
    )


def per_class_report(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Expand confusion counts into a row per observed or predicted class, plus macro and weighted averages."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    total = tp + fp + fn + tn

    def class_metrics(
        true_positives: Column, false_positives: Column, false_negatives: Column
    ) -> dict[str, Column]:
        return {
            "precision": ratio_or_zero(
                true_positives, true_positives + false_positives
            ),
            "recall": ratio_or_zero(true_positives, true_positives + false_negatives),
            "f1": f1_score(true_positives, false_positives, false_negatives),
        }

    retained = class_metrics(tn, fn, fp)
    churned = class_metrics(tp, fp, fn)
    # An absent class scores 0 on every metric, so it only needs to be excluded from the denominator.
    has_retained, has_churned = total > tp, total > tn
    n_classes = has_retained.cast("int") + has_churned.cast("int")
    macro = {
        name: ratio_or_zero(retained[name] + churned[name], n_classes)
        for name in churned
    }
    weighted = {
        name: ratio_or_zero(
            retained[name] * (tn + fp) + churned[name] * (tp + fn), total
        )
        for name in churned
    }
    report_rows = explode_records(
        [
            record(label="0", **retained, support=tn + fp, shown=has_retained),
            record(label="1", **churned, support=tp + fn, shown=has_churned),
            record(label="macro avg", **macro, support=total, shown=True),
            record(label="weighted avg", **weighted, support=total, shown=True),
        ]
    )
    accuracy = ratio_or_zero(tp + tn, total).alias("accuracy")
    return (
        counts.select(*group_cols, report_rows, accuracy).filter("shown").drop("shown")
    )


def nested_report(counts: DataFrame) -> dict[str, dict[str, float]]:
    """Collect the ``per_class_report`` of one confusion matrix (at most four rows) into a dict for a JSON report."""
    return {
        row.label: {
            "precision": row.precision,
            "recall": row.recall,
            "f1-score": row.f1,
            "support": row.support,
        }
        for row in per_class_report(counts, []).collect()
    }
