"""Python worker utilities: shipping this package, broadcasting models, and slicing text batches by size."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from stayscore.session import new_temp_path
from stayscore.sources import files

T = TypeVar("T")

SLICE_BYTES = 2**20
BATCH_BYTES = 6 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).parents[1]
_shipped_to: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and lower the Arrow batch size unless the session already sets it.

    The JVM and its Python worker each hold a batch off-heap, and text data fills Spark's default 64 MB batches.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors. Skipped when run from an archive, which they already have."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    path = f"{new_temp_path(spark)}/{_PACKAGE.name}-tasks.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_to.add(sc.applicationId)


def share(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size. Each worker reuses its copy, including any caches, across tasks."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts, each covering at most ``max_bytes`` plus one text."""
    if len(values):
        end_offsets = np.cumsum(
            pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        boundaries = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
        yield from (
            slice(start, end)
            for start, end in pairwise([0, *boundaries.tolist(), len(values)])
        )


def map_slices(
    values: Column, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply an Arrow array-to-array function to a string or binary column, one slice at a time."""

    @arrow_udf(result_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in iter_slices(batch):
                yield function(batch[part])

    return apply_to_slices(values)
