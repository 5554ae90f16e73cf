"""Versioned tables with atomic overwrites and upserts, built on `matchform.sources.versions`."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchform.operators.keyed import null_safe_join
from matchform.operators.sieve import BloomFilter
from matchform.sources import folders
from matchform.sources.scratch import PARQUET_CODEC
from matchform.sources.versions import Version, list_live_versions, publish_version

DELETED_COLUMN = "is_deleted"
PARTITION_COLUMN = "part"
_VERSION_COLUMN = "change_no"
_TOUCHED_COLUMN = "_touched"
# Kinds of delta version on top of a full snapshot: a single upsert, or all upserts since the snapshot, compacted.
_CHANGES, _DIGEST = "changes", "digest"
# Compaction rewrites the table once its deltas reach this fraction of the snapshot's size.
_REWRITE_THRESHOLD = 0.25

# Round-trip strings exactly: escape quotes by doubling, preserve surrounding whitespace and end records only on LF.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class StoredTable:
    """A versioned table in a directory. Upserts require `key`, and CSV reads use `csv_schema` if it is set.

    `partition` maps the key to one of a few hundred integers, which are used to partition the Parquet files.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str] = ()
    partition: Callable[[], Column] | None = None
    csv_schema: str | None = None
    compact_after: int = 32

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(list_live_versions(self.spark, self.folder))

    def version(self) -> int:
        """Return the current version number, which increases with every write."""
        return self._live()[-1].number

    def source_version(self) -> int:
        """Return the upstream table's `version`, as recorded by the latest write."""
        return self._live()[-1].facts["source_version"]

    def rows_written(self) -> int:
        """Return the row count recorded at write time. After upserts, this is an upper bound."""
        return sum(version.facts["n_rows"] for version in self._live())

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to `partitions`. Later writes don't affect the result."""
        return self._read(partitions)

    def look_up(self, keys_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Return rows matching `keys_df` on the key or its subset `columns`, reading only the relevant partitions."""
        columns = columns or self.key
        return null_safe_join(
            self.candidates(keys_df, columns),
            keys_df.select(*columns).distinct(),
            columns,
            "semi",
        )

    def candidates(self, keys_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Like `look_up`, but allow false positives. Saves a shuffle if the result is joined to `keys_df` anyway."""
        partitions, n_keys = keys_df.agg(
            F.collect_set(self._partition()), F.count("*")
        ).first()
        return self._read(partitions, BloomFilter(keys_df, columns or self.key, n_keys))

    def revisions(self) -> DataFrame:
        """Read the current rows and any earlier revisions that are still stored, without a shuffle."""
        snapshot, *deltas = self._live()
        df = self._scan([snapshot], None)
        if deltas:
            changes = (
                self._scan(deltas, None)
                .filter(~F.col(DELETED_COLUMN))
                .drop(DELETED_COLUMN, _VERSION_COLUMN)
            )
            df = df.unionByName(changes, allowMissingColumns=True)
        return df.drop(PARTITION_COLUMN)

    def replace(
        self, rows: DataFrame, file_format: str = "parquet", source_version: int = 0
    ) -> "StoredTable":
        """Overwrite the table with `rows`."""
        self._write(rows, file_format, (), source_version)
        return self

    def upsert(self, changes: DataFrame, source_version: int = 0) -> "StoredTable":
        """Insert or replace one row per key, and delete the keys whose optional ``is_deleted`` flag is true.

        Only the changes are written, as a delta. Deltas are compacted every `compact_after` upserts and merged
        into the snapshot only if they are large, so a small batch never forces a rewrite of a large table.
        """
        self._require_key()
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        live_versions = list_live_versions(self.spark, self.folder)
        if not live_versions:
            return self.replace(
                changes.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN),
                source_version=source_version,
            )
        self._write(changes, _CHANGES, live_versions, source_version)
        if len(live_versions) >= self.compact_after:
            self._compact()
        return self

    def _live(self) -> list[Version]:
        live_versions = list_live_versions(self.spark, self.folder)
        if not live_versions:
            raise FileNotFoundError(f"No complete table is stored at {self.folder}")
        return live_versions

    def _partition(self) -> Column:
        return (self.partition() if self.partition else F.lit(0)).cast("int")

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        base_versions: Sequence[Version],
        source_version: int,
    ) -> None:
        def write_version(version: Version) -> dict:
            observation = Observation()
            partitions = F.collect_set(self._partition()).alias("partitions")
            output_df = rows.observe(
                observation, F.count("*").alias("n_rows"), partitions
            )
            if base_versions:
                output_df = output_df.withColumn(_VERSION_COLUMN, F.lit(version.number))
            if kind == "csv":
                output_df.write.options(**_CSV_OPTIONS).csv(version.path)
            elif self.partition and not base_versions:
                output_df = output_df.withColumn(PARTITION_COLUMN, self._partition())
                output_df.write.partitionBy(PARTITION_COLUMN).parquet(
                    version.path, compression=PARQUET_CODEC
                )
            else:
                output_df.write.parquet(version.path, compression=PARQUET_CODEC)
            return {
                **observation.get,
                "schema": output_df.schema.jsonValue(),
                "source_version": source_version,
            }

        publish_version(self.spark, self.folder, kind, write_version, base_versions)

    def _scan(
        self,
        versions: Sequence[Version],
        partitions: Collection[int] | None,
        key_filter: BloomFilter | None = None,
    ) -> DataFrame:
        paths = [version.path for version in versions]
        schema = StructType.fromJson(versions[-1].facts["schema"])
        if versions[-1].kind == "csv":
            df = self.spark.read.load(
                paths, "csv", self.csv_schema or schema, **_CSV_OPTIONS
            )
        else:
            df = self.spark.read.load(paths, "parquet", schema)
        if PARTITION_COLUMN not in schema.names:
            df = df.withColumn(PARTITION_COLUMN, self._partition())
        if partitions is not None:
            df = df.filter(F.col(PARTITION_COLUMN).isin(list(partitions)))
        return key_filter.narrow(df) if key_filter else df

    def _read(
        self, partitions: Collection[int] | None, key_filter: BloomFilter | None = None
    ) -> DataFrame:
        """Merge the snapshot and deltas on read, shuffling only the snapshot rows that a delta may have replaced."""
        snapshot, *deltas = self._live()
        df = self._scan([snapshot], partitions, key_filter)
        if deltas:
            changes = self._newest_changes(deltas, partitions, key_filter)
            n_changes = sum(version.facts["n_rows"] for version in deltas)
            df = BloomFilter(self._scan(deltas, partitions), self.key, n_changes).mark(
                df, _TOUCHED_COLUMN
            )
            unchanged = null_safe_join(
                df.filter(_TOUCHED_COLUMN), changes.select(*self.key), self.key, "anti"
            )
            df = (
                df.filter(~F.col(_TOUCHED_COLUMN))
                .union(unchanged)
                .drop(_TOUCHED_COLUMN)
            )
            df = df.unionByName(
                changes.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN),
                allowMissingColumns=True,
            )
        return df.drop(PARTITION_COLUMN)

    def _newest_changes(
        self,
        deltas: Sequence[Version],
        partitions: Collection[int] | None = None,
        key_filter: BloomFilter | None = None,
    ) -> DataFrame:
        self._require_key()
        changes = self._scan(deltas, partitions, key_filter)
        if len(deltas) > 1:
            # Each delta has at most one row per key, and deduplicating with a window lets Spark prune unused columns.
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc(_VERSION_COLUMN))
            )
            changes = (
                changes.withColumn("_age", row_number).filter("_age = 1").drop("_age")
            )
        return changes.drop(_VERSION_COLUMN)

    def _compact(self) -> None:
        snapshot, *deltas = self._live()
        delta_bytes = sum(
            folders.total_size(self.spark, version.path) for version in deltas
        )
        if delta_bytes >= _REWRITE_THRESHOLD * folders.total_size(
            self.spark, snapshot.path
        ):
            self.replace(self.read(), snapshot.kind, self.source_version())
        else:
            self._write(
                self._newest_changes(deltas).drop(PARTITION_COLUMN),
                _DIGEST,
                [snapshot],
                self.source_version(),
            )

    def _require_key(self) -> None:
        if not self.key:
            raise ValueError(
                f"The table at {self.folder} takes upserts, so its key must be given."
            )
