"""Stored tables whose current folders one log names, so that changes show all at once.

Layout under ``root`` (any Hadoop-compatible path)::

    <table>/<change>/               rows that one change wrote
    _versions/number=<n>/           everything that version n consists of

A change first writes its rows to folders of their own and then adds one version
to the log, as a single small file.  A version names, for every table, the
folders that hold it; a table that did not change keeps its folders.  Readers
take the highest version, so they see all tables as one change left them, and a
change that stops midway stays invisible.  One writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "table_name string, folder string, bucket int, run string, number int"


@dataclass(frozen=True)
class Version:
    """All tables as one change left them, for reading by name."""

    spark: SparkSession
    root: str
    number: int
    folders: dict[str, dict[str, int | None]]  # folders of each table, with the key bucket they hold
    runs: frozenset[str] = field(default_factory=frozenset)  # the staging runs that are in it

    def table(self, name: str) -> DataFrame:
        if name not in self.folders:
            raise LookupError(f"no table {name} is published under {self.root}")
        return self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in self.folders[name]])

    def create_views(self) -> None:
        """Make every table readable by its name in SQL, all from this version."""
        for name in self.folders:
            self.table(name).createOrReplaceTempView(name)


class PublishedTables:
    """The tables under one root: the current version, and ways to write the next."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> Version:
        """The version published last; one without tables before the first."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.root}/_versions")
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            return Version(self.spark, self.root, 0, {})
        number = log.agg(F.max("number")).first()[0] or 0
        folders: dict[str, dict[str, int | None]] = {}
        runs = set()
        for row in log.where(F.col("number") == number).collect():
            if row.run is None:
                folders.setdefault(row.table_name, {})[row.folder] = row.bucket
            else:
                runs.add(row.run)
        return Version(self.spark, self.root, number, folders, frozenset(runs))

    def write(self, name: str, rows: DataFrame) -> str:
        """Write rows to a new folder of a table, which no reader sees yet."""
        folder = f"{name}/{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.root}/{folder}", compression="zstd")
        return folder

    def read(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{folder}")

    def publish(self, before: Version, changed: dict[str, dict[str, int | None]], runs: frozenset[str] = frozenset()) -> Version:
        """Add the version that follows ``before``: its tables, with the ``changed`` ones replaced."""
        after = Version(self.spark, self.root, before.number + 1, {**before.folders, **changed}, before.runs | runs)
        tables = [(name, folder, bucket, None, after.number) for name, parts in after.folders.items() for folder, bucket in parts.items()]
        entries = self.spark.createDataFrame(tables + [(None, None, None, run, after.number) for run in sorted(after.runs)], LOG)
        entries.coalesce(1).write.mode("append").partitionBy("number").parquet(f"{self.root}/_versions")
        return after

    def copy(self, into: PublishedTables, rewritten) -> Version:
        """Write the current version to another, empty root, each table's rows as ``rewritten(name, rows)`` gives them."""
        now = self.latest()
        folders = {name: {into.write(name, rewritten(name, self.read(f))): bucket for f, bucket in parts.items()} for name, parts in now.folders.items()}
        return into.publish(into.latest(), folders, now.runs)

    def insert_absent(self, name: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """Add the rows whose key the table lacks and return them.

        Repeated keys are inserted once.  What is stored stays as it is, and
        where nothing is absent no version is added.
        """
        before = self.latest()
        rows = rows.dropDuplicates(key)
        if name in before.folders:
            rows = rows.join(before.table(name).select(*key), key, "left_anti").select(*rows.columns)
        folder = self.write(name, rows)
        inserted = self.read(folder)
        if name not in before.folders or not inserted.isEmpty():
            self.publish(before, {name: {**before.folders.get(name, {}), folder: None}})
        return inserted

    def merge(self, name: str, incoming: DataFrame, key: list[str], merged, buckets: int = 64, runs: frozenset[str] = frozenset()) -> DataFrame:
        """Merge rows into a table kept in buckets of its key, and return the table.

        ``merged(current, incoming)`` gives the rows that replace those of the
        buckets that the incoming keys fall into; other buckets are neither
        read nor written.  A bucket is written by one task, so ``buckets``, which
        must stay the same for a table, grows with the size it will reach.
        """
        before = self.latest()
        place = bucket_of(key, buckets)
        touched = {row[0] for row in incoming.select(place).distinct().collect()}
        if touched:
            stored = before.folders.get(name, {})
            old = [folder for folder, bucket in stored.items() if bucket in touched]
            current = self.spark.read.parquet(*[f"{self.root}/{f}" for f in old]) if old else incoming.limit(0)
            change = f"{name}/{uuid.uuid4().hex[:12]}"
            rows = merged(current, incoming).withColumn("bucket", place).repartition("bucket")
            rows.write.partitionBy("bucket").parquet(f"{self.root}/{change}", compression="zstd")
            new = {f"{change}/bucket={bucket}": bucket for bucket in touched}
            before = self.publish(before, {name: {f: b for f, b in stored.items() if b not in touched} | new}, runs)
        return before.table(name) if name in before.folders else incoming


def bucket_of(key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
