"""Stage tables and keyed tables on the shared file system, written only with Spark's writers.

A keyed table is a folder of immutable snapshots ``v=<n>`` plus an append-only log
``_log`` (version, tag, rows). The log row is written after its snapshot, so readers
(which follow the log) never see a half-written version, and a tag in the log marks
a merge as applied: reapplying it is skipped, which makes reruns and stream replays
idempotent. A merge rewrites the table (anti-join + union, or a keyed ``max_by`` when
newer rows must not be replaced by older ones).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwatch.session import new_state_dir

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("tag", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("committed_at", T.TimestampType()),
])


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared state and read it back: what follows doesn't compute it again."""
    path = new_state_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False,
                  fmt: str = "parquet") -> dict:
    """Write ``df`` and return the number of rows written.

    A table written as a whole is counted from its files, where Parquet's footers have the answer.
    ``dynamic`` overwrites only the partitions present in ``df``, so there the rows are written
    apart first and counted there.
    """
    if dynamic:
        df = materialise(df, "counted-rows")
    writer = df.write.mode("overwrite").format(fmt)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        # Quotes inside fields are doubled, as spreadsheet tools write them.
        writer = writer.option("header", True).option("quote", '"').option("escape", '"')
    writer.save(path)
    if dynamic:
        return {"rows": df.count()}
    return {"rows": df.sparkSession.read.schema(df.schema).format(fmt).option("header", True).load(path).count()}


def _read_log(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table_dir}/_log")
    except AnalysisException:
        return None


class KeyedTable:
    """A table merged by key, versioned by snapshot and guarded by an applied-tags log."""

    def __init__(self, spark: SparkSession, table_dir: str, keys: list[str], schema: T.StructType):
        self.spark, self.dir, self.keys, self.schema = spark, table_dir.rstrip("/"), keys, schema
        if _read_log(spark, self.dir) is None:
            spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.dir}/_log")

    def _log(self) -> DataFrame | None:
        return _read_log(self.spark, self.dir)

    def current_version(self) -> int:
        log = self._log()
        if log is None:
            return 0
        v = log.agg(F.max("version")).first()[0]
        return int(v or 0)

    def applied(self, tag: str) -> bool:
        log = self._log()
        return log is not None and log.where(F.col("tag") == tag).limit(1).count() > 0

    def read(self) -> DataFrame:
        v = self.current_version()
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.dir}/v={v:08d}")

    def applied_tags(self) -> set[str]:
        log = self._log()
        return set() if log is None else {r[0] for r in log.select("tag").distinct().collect()}

    def merge(self, rows: DataFrame, tag: str | list[str], prefer: list[str] | None = None,
              partition_by: list[str] | None = None, replace: bool = False) -> bool:
        """Merge ``rows`` (at most one per key, unless ``prefer`` decides) unless ``tag`` was applied.

        Without ``prefer`` an incoming row replaces the stored row of its key; with it,
        the row with the greater ``prefer`` tuple wins, whichever arrived first. With ``replace``
        the rows become the whole table. A list of tags records several inputs merged in one
        version. True when written.
        """
        tags = [tag] if isinstance(tag, str) else list(tag)
        if not tags or all(self.applied(t) for t in tags):
            return False
        cols = [f.name for f in self.schema.fields]
        incoming = rows.select(*cols)
        current = self.read()
        if replace:
            merged = incoming
        elif prefer:
            both = current.unionByName(incoming)
            payload = F.struct(*[c for c in cols if c not in self.keys])
            merged = both.groupBy(*self.keys).agg(F.max_by(payload, F.struct(*prefer)).alias("_r")).select(
                *self.keys, "_r.*").select(*cols)
        else:
            merged = current.join(incoming.select(*self.keys), self.keys, "left_anti").unionByName(incoming)
        version = self.current_version() + 1
        counts = write_counted(merged, f"{self.dir}/v={version:08d}", partition_by)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame(
            [(version, t, int(counts["rows"]), now) for t in tags], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.dir}/_log")
        return True


class RunMarkers:
    """Completion markers of pipeline stages: (stage, as_of, rows, location, columns), append-only."""

    SCHEMA = T.StructType([
        T.StructField("stage", T.StringType()), T.StructField("as_of", T.DateType()),
        T.StructField("rows", T.LongType()), T.StructField("location", T.StringType()),
        T.StructField("finished_at", T.TimestampType()), T.StructField("columns", T.StringType()),
    ])

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/_markers"

    def find(self, stage: str, as_of: dt.date):
        try:
            m = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        except AnalysisException:
            return None
        return m.where((F.col("stage") == stage) & (F.col("as_of") == F.lit(as_of))).orderBy(
            F.col("finished_at").desc()).first()

    def record(self, stage: str, as_of: dt.date, rows: int, location: str, schema: T.StructType) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(stage, as_of, int(rows), location, now, schema.json())], self.SCHEMA).coalesce(1).write.mode(
            "append").parquet(self.path)


class ChangeLog:
    """Append-only changes of a keyed table, one folder per streaming micro-batch.

    A batch writes only the keys it changed, to ``batch=<id>`` in overwrite mode, so a
    batch replayed after a restart rewrites the same folder and nothing is counted
    twice. The current table is the latest change per key (or the change with the
    greatest ``prefer`` tuple), computed by one grouped ``max_by`` when read; the cost
    of a batch is proportional to the batch, not to the table.
    """

    def __init__(self, spark: SparkSession, log_dir: str, keys: list[str], schema: T.StructType):
        self.spark, self.dir, self.keys, self.schema = spark, log_dir.rstrip("/"), keys, schema

    def append(self, rows: DataFrame, batch_id: int) -> None:
        cols = [f.name for f in self.schema.fields]
        rows.select(*cols).write.mode("overwrite").parquet(f"{self.dir}/batch={batch_id:012d}")

    def changes(self) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField("batch", T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(self.dir)
        except AnalysisException:
            return self.spark.createDataFrame([], full)

    def current(self, prefer: list[str] | None = None, where: Column | None = None) -> DataFrame:
        """The table after all changes, or after those that meet the condition ``where``."""
        cols = [f.name for f in self.schema.fields]
        payload = F.struct(*[c for c in cols if c not in self.keys])
        order = F.struct(*(prefer or []), "batch")
        changes = self.changes() if where is None else self.changes().where(where)
        return changes.groupBy(*self.keys).agg(F.max_by(payload, order).alias("_r")).select(
            *self.keys, "_r.*").select(*cols)
