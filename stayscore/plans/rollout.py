"""Pre- and post-deployment model analysis: prediction replay, segment performance and request traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from stayscore.functions.json_text import as_number, as_string
from stayscore.functions.numeric import all_of, finite_or_null, is_finite, round_even
from stayscore.functions.presentation import prediction, risk_band, top_feature
from stayscore.functions.structs import alias_columns, record
from stayscore.model.saved import serving_model
from stayscore.model.scoring import with_probability
from stayscore.operators import classification, registry
from stayscore.operators.features import (
    select_complete_inputs,
    derived_features,
    with_derived,
)
from stayscore.operators.frames import salted_join
from stayscore.schema import CATEGORICAL_FEATURES, DERIVED_FEATURES, RAW_FEATURES
from stayscore.session import materialize
from stayscore.settings import DEFAULTS, Settings
from stayscore.sources.datasets import admitted, read_subscribers
from stayscore.sources.tables import read_table
from stayscore.sources.workspace import Workspace


def replay_live_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescore logged calls with the serving model and aggregate prediction and risk band changes per earlier model.

    Calls whose prediction or band changes are written to ``changed_calls`` with both the old and new results.
    """
    model = serving_model(spark, data_dir)
    predictions = read_table(spark, data_dir, "prediction_log").filter(
        col("prediction").isNotNull() & col("probability").between(0, 1)
    )
    calls = select_complete_inputs(
        predictions,
        coalesce("model_version", lit("unknown")).alias("old_version"),
        col("prediction").alias("old_prediction"),
        col("probability").alias("old_probability"),
    )
    replayed = materialize(
        with_probability(
            with_derived(calls.dropDuplicates(["request_id"])), model.trees
        ).select(
            "request_id",
            "old_version",
            "old_prediction",
            "old_probability",
            risk_band("old_probability").alias("old_band"),
            lit(model.version).alias("new_version"),
            prediction("probability").alias("new_prediction"),
            col("probability").alias("new_probability"),
            risk_band("probability").alias("new_band"),
        )
    )
    was_churn = col("old_prediction") == 1
    is_churn = col("new_prediction") == 1
    changed = replayed.filter(
        (was_churn != is_churn) | (col("old_band") != col("new_band"))
    )
    Workspace(spark, out_dir).table("changed_calls").replace(changed)
    abs_shift = F.abs(col("new_probability") - col("old_probability"))
    return replayed.groupBy("old_version", "old_band", "new_band", "new_version").agg(
        count("*").alias("n_calls"),
        count_if(is_churn & ~was_churn).alias("n_to_churn"),
        count_if(was_churn & ~is_churn).alias("n_to_retain"),
        avg("old_probability").alias("mean_old"),
        avg("new_probability").alias("mean_new"),
        avg(abs_shift).alias("mean_abs_shift"),
        F.max(abs_shift).alias("max_abs_shift"),
    )


def segment_risk_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report actual and predicted churn, charges at risk and the quality gate result per categorical feature value.

    The report is written to ``segment_risk``, and invalid customers are quarantined.
    """
    model = serving_model(spark, data_dir)
    out = Workspace(spark, out_dir)
    segment_keys = ["feature", "code"]
    passthrough_cols = ["churn", "probability", "monthly_charges"]
    with admitted(read_subscribers(spark, data_dir), out) as features:
        scored = materialize(
            with_probability(features, model.trees).select(
                *passthrough_cols, *CATEGORICAL_FEATURES
            )
        )
    unpivoted = scored.unpivot(
        passthrough_cols, list(CATEGORICAL_FEATURES), *segment_keys
    )
    exposure = (
        unpivoted.withColumn("band", risk_band("probability"))
        .groupBy(*segment_keys)
        .agg(
            count("*").alias("n_customers"),
            avg("churn").alias("churn_rate"),
            avg("probability").alias("mean_probability"),
            *alias_columns(
                {
                    f"n_{band.lower()}": count_if(col("band") == band)
                    for band in ("High", "Medium", "Low")
                }
            ),
            F.sum(col("probability") * col("monthly_charges")).alias("charges_at_risk"),
        )
    )
    passes_gate = (col("f1") >= settings.min_f1).alias("passes_gate")
    metrics_df = classification.quality(unpivoted, segment_keys).select(
        *segment_keys, "f1", passes_gate, "roc_auc"
    )
    return out.table("segment_risk").replace(exposure.join(metrics_df, segment_keys))


def prediction_traces(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each logged call with its model attributes, derived features, result and explanation.

    Each call is written to ``traces`` once as a root span. Successful calls have three child spans, one per step.
    """
    versions = read_table(spark, data_dir, "model_versions")
    models = registry.readable(
        versions, "metadata", ["model_type", "val_f1", "churn_rate"]
    ).select(
        "model_version",
        as_string(registry.json_field("model_type")).alias("model_type"),
        as_number(registry.json_field("val_f1")).alias("val_f1"),
        as_number(registry.json_field("churn_rate")).alias("churn_rate_baseline"),
    )
    calls = read_table(spark, data_dir, "prediction_log").drop("arrived_at").distinct()
    succeeded = col("prediction").isNotNull()
    has_all_inputs = all_of(map(is_finite, RAW_FEATURES))
    traces = materialize(
        salted_join(calls, models, "model_version", ["request_id"], "left")
        .fillna("", ["model_version", "model_type"])
        .select("*", "inputs.*")
        .select(
            "*",
            *alias_columns(
                {
                    name: when(has_all_inputs, formula)
                    for name, formula in derived_features().items()
                }
            ),
            when(
                succeeded, finite_or_null(round_even(col("latency_s") * 1000, 2))
            ).alias("latency_ms"),
            when(succeeded, zeroifnull(array_size("contributions"))).alias(
                "n_contributions"
            ),
            when(succeeded, top_feature("contributions")).alias("top_feature"),
        )
        .drop(*RAW_FEATURES)
    )
    result_cols = ("prediction", "probability", "latency_ms")
    explanation_cols = ("n_contributions", "top_feature")
    steps = {
        "feature_engineering": DERIVED_FEATURES,
        "model_inference": result_cols,
        "explanation": (*explanation_cols, "contributions"),
    }
    children = array(
        *[
            record(name=name, outputs=to_json(struct(*outputs)))
            for name, outputs in steps.items()
        ]
    )
    spans = traces.select(
        "request_id",
        "ts",
        lit("predict").alias("name"),
        "inputs",
        struct("prediction", "probability", "error").alias("outputs"),
        struct(*models.columns, "instance_id").alias("attributes"),
        when(succeeded, children).otherwise(array()).alias("children"),
    )
    Workspace(spark, out_dir).timed_table("traces", "ts").insert_missing(
        spans, ["request_id"]
    )
    return traces.select(
        "request_id",
        "ts",
        *models.columns,
        *DERIVED_FEATURES,
        *result_cols,
        *explanation_cols,
    )
