"""A folder of Parquet tables that jobs write and serving queries read.

Four write patterns cover the pipeline's needs without a table format:

- `append_batch`: a micro-batch lands in its own `batch_id=<n>` folder, overwritten on
  retry, so a replayed batch replaces its own rows instead of adding to them.
- `replace_partitions`: dynamic partition overwrite; rewriting a day replaces that day only.
- `replace`: a new numbered version folder; readers take the newest version whose write
  committed (Spark's `_SUCCESS` marker), so a swap is atomic and a failed write is ignored.
  `append` adds to that version.
- `merge_latest`: upsert by key into a day-partitioned table, keeping per key the row that
  is greatest by given order columns. Only touched days are read and rewritten, and the
  result does not depend on merge order, so a repeated merge changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwise.operators.compaction import pick_greatest

VERSION_PREFIX = "v="


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths and listing -------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def exists(self, table: str) -> bool:
        return self._exists(self.path(table))

    def committed(self, table: str) -> bool:
        """Whether a write to this folder has been completed."""
        return self._exists(f"{self.path(table)}/_SUCCESS")

    def names(self, folder: str) -> list[str]:
        """Names in a folder under the root, without hidden ones; none if it is absent."""
        fs, p = self._fs(self.path(folder))
        found = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
        return [name for name in found if not name.startswith(("_", "."))]

    def move(self, file: str, to: str) -> None:
        """Move one file within the root. A file that is there already stays as it is."""
        fs, target = self._fs(self.path(to))
        fs.mkdirs(target.getParent())
        source = self._fs(self.path(file))[1]
        if not fs.exists(target) and not fs.rename(source, target):
            raise OSError(f"{source} could not be moved to {target}")

    def _versions(self, table: str) -> list[tuple[int, bool]]:
        """(number, committed) of each version folder of a replaced table."""
        fs, p = self._fs(self.path(table))
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX):
                done = fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                out.append((int(name[len(VERSION_PREFIX):]), bool(done)))
        return sorted(out)

    def _current(self, table: str) -> str | None:
        """The folder that holds the table's rows: its newest committed version, or the table's own
        folder when it has no versions. None when nothing was ever committed."""
        versions = self._versions(table)
        committed = [n for n, done in versions if done]
        if committed:
            return f"{self.path(table)}/{VERSION_PREFIX}{committed[-1]}"
        return self.path(table) if not versions and self.exists(table) else None

    # -- reading -----------------------------------------------------------------------
    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """The table's rows, with the given schema if there is one. An absent table, or one whose first
        version was never committed, then reads as empty."""
        current = self._current(table)
        if current:
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(current)
        if schema is None:
            raise FileNotFoundError(self.path(table))
        return self.spark.createDataFrame([], schema)

    def holds(self, table: str) -> bool:
        return self._current(table) is not None

    # -- writing -----------------------------------------------------------------------
    def append_batch(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Write one micro-batch to its own folder; a retry of the batch overwrites it."""
        df.write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={int(batch_id)}")

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows to the table's current version, or make them its first."""
        current = self._current(table)
        if current:
            df.write.mode("append").parquet(current)
        else:
            self.replace(df, table)

    def replace_partitions(self, df: DataFrame, table: str, partition_cols: Sequence[str]) -> None:
        """Overwrite only the partitions present in `df`.

        Rows are rebalanced by the partition columns first, so each partition is written by
        few tasks; adaptive execution still splits a partition that is too large for one.
        """
        (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols).parquet(self.path(table)))

    def replace(self, df: DataFrame, table: str) -> int:
        """Write `df` as the table's next version and return its number.

        `df` may read the table itself: older versions stay as they are.
        """
        versions = self._versions(table)
        number = (versions[-1][0] + 1) if versions else 1
        df.write.mode("errorifexists").parquet(f"{self.path(table)}/{VERSION_PREFIX}{number}")
        return number

    def merge_latest(self, incoming: DataFrame, table: str, keys: Sequence[str], order: Sequence[str],
                     day_col: str, unique: bool = False) -> None:
        """Upsert `incoming` into a table partitioned by `day_col`, keeping per key the row
        greatest by `order`. Only the days present in `incoming` are read and rewritten.
        `unique` says `incoming` already has one row per key (an update-mode batch does), so
        it is not compacted on its own first."""
        cols = incoming.columns
        fresh = incoming if unique else pick_greatest(incoming, keys, order, [c for c in cols if c not in keys])
        if self._exists(self.path(table)):
            days = fresh.select(day_col).distinct()
            # Semi join on the partition column: Spark broadcasts the days if they are few and prunes the
            # table's partitions to the touched days before reading them.
            existing = self.spark.read.parquet(self.path(table)).join(days, day_col, "left_semi").select(*cols)
            merged = pick_greatest(existing.unionByName(fresh.select(*cols)), keys, order,
                                   [c for c in cols if c not in keys])
            # Cut the lineage: the rewrite must not read the partitions it replaces.
            merged = merged.checkpoint(eager=True)
        else:
            merged = fresh
        self.replace_partitions(merged.select(*cols), table, [day_col])

    def replace_keys(self, fresh: DataFrame, table: str, keys: Sequence[str], day_col: str) -> None:
        """Put `fresh` in place of the stored rows with the same keys, in a table partitioned by
        `day_col`. All other rows of the touched days are kept; other days are not read."""
        if self._exists(self.path(table)):
            stored = self.spark.read.parquet(self.path(table)).join(fresh.select(day_col).distinct(), day_col, "left_semi")
            kept = stored.join(fresh.select(*keys), list(keys), "left_anti").select(*fresh.columns)
            # Cut the lineage: the rewrite must not read the partitions it replaces.
            fresh = kept.unionByName(fresh).checkpoint(eager=True)
        self.replace_partitions(fresh, table, [day_col])


def work_root(spark: SparkSession, purpose: str) -> str:
    """A folder for a job's tables and stream checkpoints under the shared checkpoint folder
    the cluster names in `spark.checkpoint.dir`."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job tables and checkpoints")
    return f"{base.rstrip('/')}/tickwise/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point SparkContext checkpoints at `spark.checkpoint.dir` when only the setting is given."""
    if spark.sparkContext.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError("spark.checkpoint.dir is not set")
        spark.sparkContext.setCheckpointDir(base)


__all__ = ["TableStore", "work_root", "ensure_checkpoint_dir"]
