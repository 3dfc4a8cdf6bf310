"""Write tables so that readers only ever see complete ones.

Each table is written to its own version folder, ``{root}/{table}/build={run_id}``.
A write that stops part way leaves only an unpublished folder behind.  Once
every table of a step is written, one row per table is appended to the
manifest, ``{root}/_manifest``, in a single file; readers resolve a table
through the manifest, so they see either the previous set of versions or the
new one, never a mix or a half-written folder.  Rerunning a step with the
same run id skips tables that are already published, which makes a restarted
run finish with the same tables as an uninterrupted one.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcheck.sources.schemas import TableSpec

MANIFEST_SCHEMA = "run_id STRING, table_name STRING, path STRING, row_count BIGINT, published_ns BIGINT"


def guard_not_null(df: DataFrame, columns) -> DataFrame:
    """Fail the write job when a NOT NULL column holds a NULL; file tables cannot enforce it."""
    out = df
    for c in columns:
        out = out.withColumn(
            c,
            F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {c}"))).otherwise(F.col(c)),
        )
    return out


def lay_out(df: DataFrame, spec: TableSpec | None = None, partition_by=(), sort_by=(), finish=None) -> DataFrame:
    """Cluster rows for the write and sort them within each task.

    A table with partition folders is rebalanced on its partition columns:
    adaptive execution merges small partitions into files of the advisory
    size and splits a heavy partition value (a month holding much of the
    data) over several tasks.  A table without folders is range-partitioned
    on its sort keys, so files cover disjoint key ranges.  Either way rows are
    sorted within files, so Parquet statistics can skip row groups.

    ``finish`` adds columns that follow from the others once the rows are clustered, so
    that they need not be shuffled.
    """
    if not partition_by and spec is not None:
        partition_by = tuple(name for name, _ in spec.partition_columns())
    sort_by = tuple(sort_by or (spec.sort_by if spec else ()))
    keys = [*partition_by, *sort_by]
    if not keys:
        return df
    clustered = df.hint("rebalance", *partition_by) if partition_by else df.repartitionByRange(*keys)
    return (finish(clustered) if finish else clustered).sortWithinPartitions(*keys)


class Warehouse:
    """A folder of published tables with an append-only manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -------------------------------------------------------------
    def version_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/build={run_id}"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return fs.exists(jpath)

    # -- manifest ----------------------------------------------------------
    def manifest(self) -> DataFrame:
        if not self.exists(self.manifest_path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)

    def published(self, run_id: str | None = None) -> dict[str, tuple[str, int]]:
        """Latest published (path, row_count) per table, optionally of one run only."""
        m = self.manifest()
        if run_id is not None:
            m = m.where(F.col("run_id") == run_id)
        latest = (
            m.groupBy("table_name")
            .agg(F.max_by(F.struct("path", "row_count"), "published_ns").alias("v"))
            .select("table_name", "v.path", "v.row_count")
        )
        return {r.table_name: (r.path, r.row_count) for r in latest.collect()}

    def publish(self, run_id: str, written: dict[str, tuple[str, int]]) -> None:
        """Make a set of written tables visible together, as one manifest file."""
        if not written:
            return
        now = time.time_ns()
        rows = [(run_id, name, path, int(n), now) for name, (path, n) in sorted(written.items())]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.manifest_path
        )

    # -- tables ------------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        table: str,
        run_id: str,
        spec: TableSpec | None = None,
        partition_by=(),
        sort_by=(),
        ranged: bool = False,
        finish: Callable[[DataFrame], DataFrame] | None = None,
        kept: DataFrame | None = None,
    ) -> tuple[str, int]:
        """Write one table version; returns its path and row count, read back from the files.

        ``ranged`` says that the rows are range-partitioned on the table's sort keys already.
        ``finish`` is as for :func:`lay_out`.  ``kept`` holds further rows, read from a
        version of the same table: they are in its layout already, so they are not shuffled.
        """
        path = self.version_path(table, run_id)
        late = [c for c in spec.not_null if c not in df.columns] if spec and finish else []
        out = guard_not_null(df, [c for c in spec.not_null if c not in late]) if spec else df
        if partition_by or not spec:
            partition_by = tuple(partition_by)
        else:
            derived = spec.partition_columns()
            for name, expr in derived:
                if expr is not None:
                    out = out.withColumn(name, expr)
                    kept = kept.withColumn(name, expr) if kept is not None else None
            partition_by = tuple(name for name, _ in derived)
        if not self.exists(f"{path}/_SUCCESS"):
            if ranged:
                laid_out = out.sortWithinPartitions(*spec.sort_by)
            else:
                laid_out = guard_not_null(lay_out(out, spec, partition_by, sort_by, finish), late)
            if kept is not None:
                keys = [*partition_by, *(sort_by or (spec.sort_by if spec else ()))]
                laid_out = kept.unionByName(laid_out).sortWithinPartitions(*keys)
            writer = laid_out.write.mode("overwrite").option("compression", "zstd")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        n = self.spark.read.parquet(path).count()
        return path, n

    def read_path(self, path: str, spec: TableSpec | None = None) -> DataFrame:
        df = self.spark.read.option("basePath", path).parquet(path)
        if spec is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.struct().fields])
        return df

    def read(self, table: str, spec: TableSpec | None = None, run_id: str | None = None) -> DataFrame:
        """The latest published version of a table."""
        found = self.published(run_id)
        if table not in found:
            raise KeyError(f"table {table} is not published in {self.root}")
        return self.read_path(found[table][0], spec)
