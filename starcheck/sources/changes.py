"""Tables kept as a base and the changes of later loads, merged when read.

A load writes the rows of the keys it changed, and a marker for each key that lost all its
rows; files of earlier loads stay as they are.  Of each key, readers see the rows of the
last load that changed it.  After a number of loads a new base is written.  All tables of a
load become visible with one manifest file.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcheck.session import cut_lineage
from starcheck.sources.sinks import Warehouse

COMPACT_AFTER = 16


class ChangedTables:
    """A set of tables, each with the column that its changes go by."""

    def __init__(self, wh: Warehouse, keys: dict[str, str], schemas: dict[str, T.StructType]):
        self.wh, self.keys, self.schemas = wh, keys, schemas
        rows = wh.manifest().collect()
        self.paths = {(r.table_name, int(r.run_id.split("-")[1])): r.path for r in rows if r.run_id.startswith("load-")}
        self.pending: dict[str, tuple[str, int]] = {}
        # The number of the last published load, or 0.
        self.finished = max((load for _, load in self.paths), default=0)

    def _stored(self, table: str, load: int) -> DataFrame:
        extra = [T.StructField("_gone", T.BooleanType())] if table in self.keys else []
        schema = T.StructType([*self.schemas[table].fields, *extra])
        return self.wh.spark.read.schema(schema).parquet(self.paths[table, load]).withColumn("_load", F.lit(load))

    def read(self, table: str) -> DataFrame:
        """The table's present rows, those of the load at hand included."""
        loads = [load for name, load in self.paths if name == table]
        base = max((load for name, load in self.paths if name == f"{table}_base"), default=0)
        if base:
            self.paths[table, -base] = self.paths[f"{table}_base", base]
        later = [self._stored(table, load) for load in sorted(loads) if load > base]
        if not base and not later:
            return self.wh.spark.createDataFrame([], self.schemas[table])
        columns, key = self.schemas[table].fieldNames(), self.keys[table]
        first = self._stored(table, -base) if base else later.pop(0)
        if not later:
            return first.where("NOT _gone").select(columns)
        changes = functools.reduce(DataFrame.unionByName, later)
        last = changes.groupBy(F.col(key).alias("_key")).agg(F.max("_load").alias("_last"))
        rows = first.unionByName(changes).join(last, F.col(key) == F.col("_key"), "left")
        return rows.where("NOT _gone AND (_last IS NULL OR _load = _last)").select(columns)

    def change(self, table: str, load: int, rows: DataFrame, touched: DataFrame | None = None) -> tuple[DataFrame, int, int]:
        """Replace the rows of the touched keys, or all rows when ``touched`` is None.

        Returns the keys whose rows really changed, and how many rows came and went.  Only
        those keys are written.
        """
        key, columns = self.keys[table], self.schemas[table].fieldNames()
        if self.finished == 0:
            # Nothing is held yet, so every row is new.
            self._write(table, load, rows.select(*columns, F.lit(False).alias("_gone")), key)
            return self._stored(table, load).select(key).distinct(), self.pending[table][1], 0
        old = self.read(table)
        if touched is not None:
            old = old.join(touched, key, "left_semi")
        signed = rows.select(*columns, F.lit(1).alias("_n")).unionByName(old.select(*columns, F.lit(-1).alias("_n")))
        changed = cut_lineage(signed.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0"))
        n = changed.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
        keys = changed.select(key).distinct()
        if n[0] or n[1]:
            new = rows.select(*columns).join(keys, key, "left_semi").withColumn("_gone", F.lit(False))
            gone = keys.join(rows.select(key), key, "left_anti").withColumn("_gone", F.lit(True))
            self._write(table, load, new.unionByName(gone, allowMissingColumns=True), key)
        return keys, n[0] or 0, n[1] or 0

    def _write(self, table: str, load: int, rows: DataFrame, key: str | None = None) -> None:
        self.pending[table] = self.wh.write(rows, table, f"load-{load}", sort_by=(key,) if key else ())
        self.paths[table, load] = self.pending[table][0]

    def keep(self, table: str, load: int, rows: DataFrame) -> DataFrame:
        """Add a load's rows to a table that only grows; returns all its rows."""
        self._write(table, load, rows)
        loads = [n for name, n in self.paths if name == table]
        return functools.reduce(DataFrame.unionByName, [self._stored(table, n).drop("_load") for n in loads])

    def publish(self, load: int) -> None:
        """Make the load visible; every so many loads, with a new base for each table."""
        if load % COMPACT_AFTER == 0:
            for table, key in self.keys.items():
                whole = self.read(table).withColumn("_gone", F.lit(False))
                self.pending[f"{table}_base"] = self.wh.write(whole, f"{table}_base", f"load-{load}", sort_by=(key,))
        self.wh.publish(f"load-{load}", self.pending)
        self.paths |= {(table, load): path for table, (path, _) in self.pending.items()}
        self.pending, self.finished = {}, load
