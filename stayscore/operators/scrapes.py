"""Parse scraped metric pages into samples."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    concat,
    get,
    lit,
    min_by,
    octet_length,
    posexplode,
    replace,
    split,
    when,
    zeroifnull,
)

from stayscore.functions.metric_text import is_sample_line, parse_sample_line
from stayscore.functions.structs import record
from stayscore.operators.frames import with_column_evaluated_once
from stayscore.operators.series import SERIES_KEY

_STORED = -1
SAMPLES_PER_TASK = 400_000


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's non-empty, non-comment ``lines`` and a ``fault`` error message (null if the page is valid)."""
    lines = F.filter(
        split("body", "\n"), lambda line: (line != "") & ~line.startswith("#")
    )
    bad_line = get(F.filter("lines", lambda line: ~is_sample_line(line)), 0)
    error = when(col("lines").isNull(), "fetch failed").otherwise(
        concat(lit("unreadable line: "), bad_line)
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(pages, "lines", lines), "fault", error
    )


def max_sample_count(body: Column) -> Column:
    """Return an upper bound on a page's sample count: one per line, plus ``up``."""
    return (
        zeroifnull(octet_length(body) - octet_length(replace(body, lit("\n"))) + 1) + 1
    )


def merge_samples(
    stored: DataFrame, pages: DataFrame, n_samples: int, layout: Mapping[str, Column]
) -> DataFrame:
    """Merge stored samples and ``parse_pages`` output into one sample per series and timestamp, with its ``source``.

    Every page emits an ``up`` sample; invalid pages emit nothing else. Duplicates are resolved by
    precedence: the stored sample first, then the page's ``up``, then its lines in order.

    Samples take only a few bytes in storage and are rarely duplicated, so map-side aggregation would hold millions
    in one task's memory for no benefit. They are repartitioned first, with a partition count based on ``n_samples``.
    Partitioning by time range and adding the store's ``layout`` columns lets the write reuse the shuffle and sort.
    """
    n_partitions = max(
        math.ceil(n_samples / SAMPLES_PER_TASK),
        stored.sparkSession.sparkContext.defaultParallelism,
    )
    is_valid = col("fault").isNull()
    lines = when(is_valid, array_prepend("lines", "up 1")).otherwise(array(lit("up 0")))
    scraped_df = pages.select(
        "instance_id", "ts", posexplode(lines).alias("precedence", "line")
    ).select("instance_id", "ts", "precedence", *parse_sample_line(col("line")))
    source = when(col("precedence") == _STORED, "stored").otherwise("page")
    return (
        scraped_df.unionByName(stored.withColumn("precedence", lit(_STORED)))
        .repartitionByRange(n_partitions, "ts", *SERIES_KEY)
        .withColumns(dict(layout))
        .groupBy(*layout, *SERIES_KEY, "ts")
        .agg(
            min_by(record(value=col("value"), source=source), "precedence").alias(
                "winner"
            )
        )
        .select(*SERIES_KEY, "ts", "winner.*", *layout)
    )
