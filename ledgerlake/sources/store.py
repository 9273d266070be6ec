"""Where jobs read their input tables and write their changes.

A store pairs a read-only *source* folder (one Parquet file or folder per
table) with a writable *root* on the shared file system.  Changes never
overwrite a path that is being read:

* ``append(name, rows)`` adds files under ``<root>/<name>/appended``; the
  table is then the source rows plus everything appended.
* ``replace(name, rows)`` writes a complete new snapshot
  ``<root>/<name>/v<k>``; from then on the table is read from it.

Writing a table also cuts the lineage of the jobs that read it back.
On restart, a store over the same root finds the latest snapshot and the
appended files by listing the root, so a rerun sees what earlier runs wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import table_path


def _ledger_month():
    from ..functions import periods

    return periods.period_month(periods.effective_period("time_period", "entry_date"))


# Written tables laid out by a derived column: the ledger by the first day
# of each row's effective month, so period reports can prune files.
DEFAULT_LAYOUT = {"ledger_entries": ("period_month", _ledger_month)}


class TableStore:
    def __init__(self, spark: SparkSession, source: str, root: str, layout: dict | None = None):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.layout = DEFAULT_LAYOUT if layout is None else layout

    def _laid_out(self, name: str, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        if name not in self.layout:
            return rows, []
        col, make = self.layout[name]
        if col not in rows.columns:
            rows = rows.withColumn(col, make())
        return rows, [col]

    # -- file system -------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def _exists_path(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def _has_data(self, path: str) -> bool:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return False
        return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))

    def _latest_snapshot(self, name: str) -> int:
        versions = [int(c[1:]) for c in self._children(f"{self.root}/{name}") if c.startswith("v") and c[1:].isdigit()]
        return max(versions, default=0)

    # -- reading -----------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        v = self._latest_snapshot(name)
        base = f"{self.root}/{name}/v{v}" if v else table_path(self.source, name)
        if not v and not self._exists_path(base):
            return self.spark.read.parquet(f"{self.root}/{name}/appended-v0")
        df = self.spark.read.parquet(base)
        df = df.select(*[c for c in df.columns if c not in self._layout_cols(name)])
        appended = f"{self.root}/{name}/appended-v{v}"
        if self._has_data(appended):
            extra = self.spark.read.parquet(appended)
            df = df.unionByName(extra.select(*df.columns))
        return df

    def exists(self, name: str) -> bool:
        fs, p = self._fs(table_path(self.source, name))
        return fs.exists(p) or bool(self._children(f"{self.root}/{name}"))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """The table, or an empty frame of ``schema`` if it was never written."""
        if self.exists(name):
            return self.read(name)
        return self.spark.createDataFrame([], schema)

    def append_new(self, name: str, rows: DataFrame) -> None:
        """Append to a table that may not exist yet (state tables)."""
        if self.exists(name):
            self.append(name, rows)
        else:
            rows.write.mode("append").parquet(f"{self.root}/{name}/appended-v0")

    # -- writing -----------------------------------------------------------
    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows; columns the table lacks are dropped."""
        current_cols = [c for c in self.read(name).columns if c not in self._layout_cols(name)]
        v = self._latest_snapshot(name)
        laid, parts = self._laid_out(name, rows.select(*current_cols, *[c for c in rows.columns if c in self._layout_cols(name)]))
        writer = laid.write.mode("append")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{self.root}/{name}/appended-v{v}")

    def replace(self, name: str, rows: DataFrame) -> None:
        """Write a complete new version of the table."""
        v = self._latest_snapshot(name) + 1
        laid, parts = self._laid_out(name, rows)
        writer = laid.write.mode("errorifexists")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{self.root}/{name}/v{v}")

    def _layout_cols(self, name: str) -> list[str]:
        return [self.layout[name][0]] if name in self.layout else []

    def max_id(self, name: str, column: str = "id") -> int:
        from pyspark.sql import functions as F

        value = self.read(name).agg(F.max(column)).first()[0]
        return int(value or 0)
