"""Parquet tables with atomic commits."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from itertools import chain, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, xxhash64
from pyspark.sql.types import StructType

from stayscore.functions.numeric import all_of, null_as_false
from stayscore.session import materialize
from stayscore.sources import files

# Every write creates a directory. Above this limit, the smallest ones are compacted.
MAX_FOLDERS = 12


class StoredTable:
    """A table stored as Parquet files plus versioned manifests that list the active files.

    Every change writes new data files and then commits one manifest, which makes it atomic.
    Only files containing affected rows are rewritten, and files are never deleted: see
    ``superseded_files``. If two writers start from the same version, the second commit fails.

    Where a method takes ``keys``, the first should be a non-null column that increases over time, such
    as a date or an ID. Its range is pushed down to the scan, and rewritten files are range-partitioned
    by the keys, so that later changes touch progressively fewer files.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._number = 0
        self._parts: list[str] = []
        self._schema = StructType()
        self._last_batch = -1
        if manifests := files.list_dir(spark, f"{self.root}/_current"):
            self._load(int(manifests[-1].removesuffix(".json")))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        self._refresh()
        return self._number > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the stream writing to this table has already committed the micro-batch."""
        return self.exists() and batch_id <= self._last_batch

    def read(self, or_empty: StructType | str | None = None) -> DataFrame:
        """Read the latest snapshot.

        If the table does not exist, return an empty DataFrame with the schema ``or_empty``, or raise if none is given.
        """
        if self.exists():
            return self._scan(self._parts, self._schema)
        if or_empty is None:
            raise FileNotFoundError(f"no stored table at {self.root}")
        return self.spark.createDataFrame([], or_empty)

    def append(self, df: DataFrame, batch_id: int = -1) -> None:
        """Append rows to the table."""
        self._refresh()
        self._commit(self._parts + self._write(df), df.schema, batch_id)

    def replace(self, df: DataFrame, where: Column | None = None) -> DataFrame:
        """Overwrite the whole table, or only the rows matching ``where``, and return the written rows."""
        retained_parts = (
            self._parts_without(where, keys=())
            if self.exists() and where is not None
            else []
        )
        parts = self._write(df)
        self._commit(retained_parts + parts, df.schema)
        return self._scan(parts, df.schema)

    def delete(self, where: Column, keys: Sequence[str] = ()) -> None:
        """Delete the rows matching ``where``."""
        if (
            self.exists()
            and (retained_parts := self._parts_without(where, keys)) != self._parts
        ):
            self._commit(retained_parts, self._schema)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: int = -1
    ) -> DataFrame:
        """Insert ``df``, replacing all existing rows with the same keys, and return the written rows.

        ``df`` is evaluated once. A stream's ``batch_id`` is committed atomically with its rows; see ``has_batch``.
        """
        is_new = not self.exists()
        parts = self._write(df)
        written_df = self._scan(parts, df.schema)
        self._commit(
            ([] if is_new else self._parts_beside(parts, written_df, keys)) + parts,
            df.schema,
            batch_id,
        )
        return written_df

    def around(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows whose first key is between its minimum and maximum in ``df``."""
        min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).first()
        return self.read().filter(col(keys[0]).between(min_key, max_key))

    def matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows whose keys appear in ``df``."""
        return null_safe_join(self.around(df, keys), df, keys, "semi")

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table."""
        if not self.exists():
            return df
        df = materialize(df)
        return null_safe_join(df, self.matching(df, keys), keys, "anti")

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows of ``df`` whose keys are not in the table."""
        self.append(self.missing(df, keys))

    def superseded_files(self) -> list[str]:
        """List data files not referenced by the latest manifest; safe to delete while no job uses the table."""
        self._refresh()
        all_files = {
            file
            for part in files.list_dir(self.spark, self.root)
            for file in self._files_of(part)
        }
        active_files = {file for part in self._parts for file in self._files_of(part)}
        return [f"{self.root}/{file}" for file in sorted(all_files - active_files)]

    def _parts_beside(
        self, new_parts: list[str], new_df: DataFrame, keys: Sequence[str]
    ) -> list[str]:
        """Return the current parts, rewritten to exclude the rows that ``new_df`` replaces."""
        return self._rewrite(
            self.matching(new_df, keys),
            lambda df: null_safe_join(df, new_df, keys, "anti"),
            keys,
        )

    def _parts_without(self, where: Column, keys: Sequence[str]) -> list[str]:
        return self._rewrite(
            self.read().filter(where), lambda df: df.filter(~null_as_false(where)), keys
        )

    def _rewrite(
        self,
        deletes_df: DataFrame,
        keep: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ) -> list[str]:
        """Rewrite the files containing rows of ``deletes_df``, filtered by ``keep``, and return the updated parts."""
        relative_path = substring_index("_metadata.file_path", "/", -2)
        affected_files = {
            row[0] for row in deletes_df.select(relative_path).distinct().collect()
        }
        if not affected_files:
            return self._parts
        dirs = {file.split("/")[0] for file in affected_files}
        entries = [
            entry
            for part in self._parts
            for entry in (self._files_of(part) if part in dirs else [part])
        ]
        retained_df = keep(self._scan(sorted(affected_files), self._schema))
        # Salt with a hash of the whole row so that a skewed key can span several files.
        rewritten_parts = self._write(
            retained_df.repartitionByRange(*keys, xxhash64(*retained_df.columns))
        )
        return [
            entry for entry in entries if entry not in affected_files
        ] + rewritten_parts

    def _files_of(self, part: str) -> list[str]:
        """List the data files in a part, which is either a directory or a single file."""
        if part.endswith(".parquet"):
            return [part]
        names = files.list_dir(self.spark, f"{self.root}/{part}")
        return [file for name in names for file in self._files_of(f"{part}/{name}")]

    def _compacted(self, parts: list[str], schema: StructType) -> list[str]:
        """Compact the smallest directories to stay within ``MAX_FOLDERS`` and return the resulting parts.

        A large directory is merged only once the smaller ones add up to its size.
        """
        by_dir = [
            list(group)
            for _, group in groupby(sorted(parts), lambda part: part.split("/")[0])
        ]
        if len(by_dir) <= MAX_FOLDERS:
            return parts
        dir_sizes = [
            sum(files.total_size(self.spark, f"{self.root}/{part}") for part in group)
            for group in by_dir
        ]
        sizes, by_dir = zip(*sorted(zip(dir_sizes, by_dir, strict=True)), strict=True)
        candidate_counts = [
            n for n in range(2, len(sizes) + 1) if sizes[n - 1] <= sum(sizes[: n - 1])
        ]
        n_merged = max([len(sizes) - MAX_FOLDERS + 1, *candidate_counts])
        merged_parts = self._write(
            self._scan([*chain(*by_dir[:n_merged])], schema).hint("rebalance")
        )
        return [*chain(*by_dir[n_merged:]), *merged_parts]

    def _scan(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{part}" for part in parts]
        )

    def _write(self, df: DataFrame) -> list[str]:
        part = self._new_folder()
        df.write.parquet(f"{self.root}/{part}")
        return [part]

    def _new_folder(self) -> str:
        return f"{self._number + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _list_path(self, version: int) -> str:
        return f"{self.root}/_current/{version:010d}.json"

    def _refresh(self) -> None:
        while files.exists(self.spark, self._list_path(self._number + 1)):
            self._load(self._number + 1)

    def _load(self, version: int) -> None:
        self._adopt(version, files.read_json(self.spark, self._list_path(version)))

    def _commit(self, parts: list[str], schema: StructType, batch_id: int = -1) -> None:
        parts = self._compacted(parts, schema)
        manifest = {
            "parts": parts,
            "schema": schema.jsonValue(),
            "last_batch": max(batch_id, self._last_batch),
        }
        files.write_json(
            self.spark, self._list_path(self._number + 1), manifest, replace=False
        )
        self._adopt(self._number + 1, manifest)

    def _adopt(self, version: int, manifest: dict) -> None:
        self._number, self._parts, self._last_batch = (
            version,
            manifest["parts"],
            manifest["last_batch"],
        )
        self._schema = StructType.fromJson(manifest["schema"])


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    right_keys_df = right_df.select(
        *[col(key).alias(f"_{key}") for key in keys]
    ).distinct()
    return left_df.join(
        right_keys_df, all_of(col(key).eqNullSafe(col(f"_{key}")) for key in keys), how
    )
