"""Check that range-sliced running aggregates match standard window functions and that slices are not skewed."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, row_number, when

from stayscore.operators.ordered import (
    ROWS_PER_SLICE_SETTING,
    Ordering,
    with_position,
    with_rank,
)
from tests.support import assert_same_rows, collect_rows, session_setting


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where one group holds half the rows within a very narrow value range."""
    return spark.range(4_000).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 37) AS grp",
        "IF(id % 2 = 0, 1 - id * 1e-15, CAST(id % 5 AS DOUBLE)) AS value",
        "pmod(hash(id), 1000) AS n",
    )


@pytest.mark.parametrize("rows_per_slice", ["100", "1000000"])
@pytest.mark.parametrize("descending", [False, True])
def test_running_sum_and_max_match_window_functions(
    spark, skewed, rows_per_slice, descending
):
    with session_setting(spark, ROWS_PER_SLICE_SETTING, rows_per_slice):
        ordering = Ordering.fitted(skewed, ["grp"], ["value"], descending)
    window = Window.partitionBy("grp").orderBy(
        desc("value") if descending else asc("value")
    )
    sum_cols = F.sum("n").over(window).alias("n_upto"), F.sum("n").over(
        Window.partitionBy("grp")
    ).alias("n_total")
    actual_df = ordering.running_sums(skewed, ["n"]).select("id", "n_upto", "n_total")
    assert_same_rows(actual_df, collect_rows(skewed.select("id", *sum_cols)))
    expected_max_df = skewed.select("id", F.max("n").over(window).alias("n"))
    assert_same_rows(
        ordering.running_max(skewed, "n").select("id", "n"),
        collect_rows(expected_max_df),
    )


@pytest.mark.parametrize(
    "cuts", [[5], [2, 2, 7], [0, 3, 4, 8], [1, 2, 3, 3, 3, 6, 7, 8, 9]]
)
def test_slice_index_equals_number_of_boundaries_below_key(spark, cuts):
    sliced_df = Ordering(
        [], ["id"], cuts=[f'{{"id": {bound}}}' for bound in cuts]
    ).with_slice(spark.range(11))
    assert dict(sliced_df.collect()) == {
        key: sum(bound < key for bound in cuts) for key in range(11)
    }


def test_skewed_group_is_distributed_across_slices(skewed):
    sizes_df = (
        Ordering.fitted(skewed, ["grp"], ["value"])
        .with_slice(skewed)
        .groupBy("_slice")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] <= 300


def test_rank_is_equal_for_ties_and_skips_nulls(skewed):
    df = skewed.withColumn("value", when(col("id") % 11 > 0, col("value")))
    rank = when(
        col("value").isNotNull(),
        F.rank().over(Window.partitionBy("grp").orderBy(desc("value"))),
    )
    assert_same_rows(
        with_rank(df, "grp", "value", "rank"), collect_rows(df.withColumn("rank", rank))
    )


def test_position_matches_row_number_for_timestamp_and_string_keys(skewed):
    df = skewed.selectExpr(
        "TIMESTAMP_NTZ'2025-03-09 02:30:00' + grp * INTERVAL 100 MICROSECOND AS ts",
        "concat('é\"', id) AS name",
    )
    expected_df = df.withColumns(
        {
            "position": row_number().over(Window.orderBy("ts", "name")),
            "n_rows": lit(4_000),
        }
    )
    assert_same_rows(with_position(df, ["ts", "name"]), collect_rows(expected_df))
