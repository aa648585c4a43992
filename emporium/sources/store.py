"""A folder of stage, archive, quarantine and summary tables with a commit log.

Layout under ``root`` (any Hadoop-compatible path)::

    lines/<feed>/run=<run>/disposition=<d>/   labelled lines of one staging run
    summary/<feed>/run=<run>/                  per-load disposition counts of that run
    _commits/<feed>/                           one row per committed load: feed, run, batch_id, landed_at

A *run* stages the lines of one or more loads of a feed.  It writes its lines once,
partitioned by disposition, so the stage table (``new``), the archive
(``duplicate``, ``collision``) and the quarantine (``rejected``) are
partition-pruned views of one write and cannot disagree.  Only after the lines
and the summary are written does the run append its loads to the commit log
(a single small file, so the append is one rename).  Readers see only runs
that are in the log: a run that stopped before committing leaves files that
no reader uses, and a retry writes a new run.  That gives all-or-nothing
loads on plain Parquet with one writer per feed.

``erased/`` holds digests of the shoppers that were erased; what is delivered of
them later stays out.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from emporium.operators import erasure
from emporium.operators import staging as S
from emporium.session import checkpoint_root
from emporium.specs import FeedSpec

LOAD = ["batch_id", "landed_at"]
LINE = [*LOAD, "line_no"]
COMMIT_SCHEMA = StructType(
    [
        StructField("feed", StringType(), False),
        StructField("run", StringType(), False),
        StructField("batch_id", LongType(), False),
        StructField("landed_at", TimestampNTZType(), False),
        StructField("withdrawn", BooleanType(), False),
    ]
)
# Lines of earlier runs that a withdrawal or a replay replaced, and what it changed about them.
HIDDEN, CHANGES = "hidden", "changes"


def new_run_id(label: str = "run") -> str:
    """A run id that partition discovery reads as text."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


class StageStore:
    """Stage, archive, quarantine and load summary of every feed under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -----------------------------------------------------------------
    def lines_path(self, feed: str) -> str:
        return f"{self.root}/lines/{feed}"

    def summary_path(self, feed: str) -> str:
        return f"{self.root}/summary/{feed}"

    def commits_path(self, feed: str) -> str:
        # one log folder per feed, so runs of different feeds can commit concurrently
        return f"{self.root}/_commits/{feed}"

    # -- reading ---------------------------------------------------------------
    def _read(self, path: str, schema: StructType | None = None) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                if schema is not None:
                    return self.spark.createDataFrame([], schema)
                return None
            raise

    def _log(self, feed: str) -> DataFrame:
        # one folder per feed, so runs of different feeds can commit concurrently, and one for all feeds
        return self._read(f"{self.root}/_commits/{{{feed},all}}", COMMIT_SCHEMA).where(F.col("feed") == feed)

    def commits(self, feed: str) -> DataFrame:
        """Staged loads, withdrawn ones included: feed, run, batch_id, landed_at."""
        return self._log(feed).where("not withdrawn").drop("withdrawn")

    def withdrawals(self, feed: str) -> DataFrame:
        """Withdrawn loads: feed, run, batch_id, landed_at."""
        return self._log(feed).where("withdrawn").drop("withdrawn")

    def committed_runs(self, feed: str) -> DataFrame:
        return self._log(feed).select("run").distinct()

    def runs(self, specs: list[FeedSpec]) -> dict[str, bool]:
        """Every committed run of the feeds, and whether it changed what earlier runs had staged."""
        logs = [self._log(s.feed).select("run", "withdrawn") for s in specs]
        replaced = [self._read(self.derived_path(HIDDEN, s.feed)) for s in specs]
        logs += [lines.select("run", F.lit(True)).join(self.committed_runs(s.feed), "run", "left_semi") for s, lines in zip(specs, replaced) if lines is not None]
        return {r.run: r.changed for r in reduce(DataFrame.union, logs).groupBy("run").agg(F.max("withdrawn").alias("changed")).collect()}

    def _visible(self, spec: FeedSpec) -> DataFrame | None:
        """Lines of committed runs with their ``run``, without withdrawn loads and replaced lines."""
        df = self._read(self.lines_path(spec.feed))
        if df is None:
            return None
        df = df.join(self.committed_runs(spec.feed), "run", "left_semi")
        hidden = self.derived(HIDDEN, spec)
        if hidden is None:
            return df
        return df.join(self.withdrawals(spec.feed), LOAD, "left_anti").join(hidden, ["run", *LINE], "left_anti")

    def lines(self, spec: FeedSpec, runs: Iterable[str] | None = None) -> DataFrame | None:
        """Labelled lines of the feed, of all runs or of the given ones; None before the first run."""
        df = self._visible(spec)
        if df is not None and runs is not None:
            df = df.where(F.col("run").isin(*runs))
        return None if df is None else df.select(*S.labelled_columns(spec))

    def stage(self, spec: FeedSpec, runs: Iterable[str] | None = None) -> DataFrame | None:
        """The stage table: new lines with their digest and load time."""
        lines = self.lines(spec, runs)
        return None if lines is None else S.staged_rows(lines, spec)

    def archive(self, spec: FeedSpec) -> DataFrame | None:
        lines = self.lines(spec)
        return None if lines is None else S.archived_rows(lines, spec)

    def quarantine(self, spec: FeedSpec) -> DataFrame | None:
        lines = self.lines(spec)
        return None if lines is None else S.quarantined_rows(lines, spec)

    def summary(self, spec: FeedSpec) -> DataFrame | None:
        df = self._read(self.summary_path(spec.feed))
        if df is None:
            return None
        counts = df.join(self.committed_runs(spec.feed), "run", "left_semi")
        # a load that arrived in parts was counted by several runs, and withdrawals correct earlier counts
        return counts.groupBy("feed", "batch_id", "landed_at", "disposition").agg(F.sum("lines").alias("lines")).where("lines <> 0")

    def derived_path(self, name: str, feed: str) -> str:
        return f"{self.root}/derived/{name}/{feed}"

    def derived(self, name: str, spec: FeedSpec) -> DataFrame | None:
        """A table each run derived from its own lines, over committed runs only."""
        df = self._read(self.derived_path(name, spec.feed))
        if df is None:
            return None
        df = df.join(self.committed_runs(spec.feed), "run", "left_semi").drop("run")
        return df.withColumnRenamed("line_run", "run")

    def changes(self, spec: FeedSpec) -> DataFrame:
        """Lines to which withdrawals and replays gave another disposition: the old and the new one."""
        changed = self.derived(CHANGES, spec)
        columns = [F.lit(spec.feed).alias("feed"), "batch_id", "line_no", "landed_at"]
        if changed is None:
            empty = "batch_id bigint, line_no bigint, landed_at timestamp_ntz, old_disposition string, new_disposition string"
            return self.spark.createDataFrame([], empty).select(*columns, "old_disposition", "new_disposition")
        return changed.select(*columns, "old_disposition", F.col("disposition").alias("new_disposition"))

    def erased(self) -> DataFrame | None:
        """Digests of the shoppers whose data was erased; None if there are none."""
        return self._read(f"{self.root}/erased")

    def _admitted(self, spec: FeedSpec, feed_lines: DataFrame) -> DataFrame:
        erased = self.erased()
        return feed_lines if erased is None else erasure.delivered_lines(feed_lines, spec, erased)

    # -- writing ---------------------------------------------------------------
    def copy_without(self, erased: DataFrame, specs: list[FeedSpec], into: StageStore) -> None:
        """Write the feeds' tables to another, empty store without the ``erased`` shoppers.

        Runs, loads and the load summary stay as they are.  Lines that were withdrawn
        or replaced are left behind, and so is the record of what changed about them.
        """
        digests = erased if self.erased() is None else erased.union(self.erased())
        digests.distinct().write.parquet(f"{into.root}/erased")
        digests = self.spark.read.parquet(f"{into.root}/erased")
        for spec in specs:
            lines = self._visible(spec)
            if lines is None:
                continue
            parts = ["run", "disposition"]
            kept = erasure.staged_lines(lines, spec, digests).select("run", *S.labelled_columns(spec))
            # few files for each run, however the join dealt the lines out
            kept.hint("rebalance", *parts).write.partitionBy(*parts).parquet(into.lines_path(spec.feed))
            for folder in ("summary", f"derived/{HIDDEN}"):
                rows = self._read(f"{self.root}/{folder}/{spec.feed}")
                if rows is not None:
                    rows = rows.join(self.committed_runs(spec.feed), "run", "left_semi")
                    rows.hint("rebalance", "run").write.partitionBy("run").parquet(f"{into.root}/{folder}/{spec.feed}")
            self._log(spec.feed).coalesce(1).write.parquet(into.commits_path(spec.feed))

    def write_run(
        self,
        spec: FeedSpec,
        labelled: DataFrame,
        run: str,
        commit: bool = True,
        derived: dict | None = None,
    ) -> None:
        """Write one run's labelled lines, summary and derived tables, then commit its loads.

        With ``commit=False`` the files are written but no reader sees them,
        which is what a run that stopped before its commit leaves behind.
        ``derived`` maps a table name to a function of the run's written
        lines; each result is stored under the run before the commit.
        """
        lines_dir = f"{self.lines_path(spec.feed)}/run={run}"
        labelled.select(*S.labelled_columns(spec)).write.mode("overwrite").partitionBy("disposition").parquet(
            lines_dir, compression="zstd"
        )
        written = self.spark.read.parquet(lines_dir)
        S.load_counts(written, spec).write.mode("overwrite").parquet(f"{self.summary_path(spec.feed)}/run={run}")
        for name, build in (derived or {}).items():
            build(written).write.mode("overwrite").parquet(f"{self.derived_path(name, spec.feed)}/run={run}")
        if commit:
            self.commit(spec, written, run)

    def commit(self, spec: FeedSpec, written: DataFrame, run: str) -> None:
        loads = written.select("batch_id", "landed_at").distinct()
        record = loads.select(F.lit(spec.feed).alias("feed"), F.lit(run).alias("run"), "batch_id", "landed_at", F.lit(False).alias("withdrawn"))
        record.coalesce(1).write.mode("append").parquet(self.commits_path(spec.feed))

    def stage_pending(
        self, spec: FeedSpec, feed_lines: DataFrame, run: str | None = None, derived: dict | None = None
    ) -> str | None:
        """Stage every line of ``feed_lines`` that is not committed yet, as one run.

        Committed lines are skipped, so a restart never applies a line twice;
        the stage rows of committed runs are the history the pending lines
        are compared with.  When more lines of a committed load arrive later,
        they are staged like a load of their own.  Returns the run id, or
        None when nothing was pending.
        """
        feed_lines = self._admitted(spec, feed_lines)
        pending = self._not_staged(spec, feed_lines)
        if pending.isEmpty():
            return None
        run = run or new_run_id()
        history = None if self.committed_runs(spec.feed).isEmpty() else self.stage(spec)
        self.write_run(spec, S.classify(pending, spec, history), run, derived=derived)
        return run

    def _not_staged(self, spec: FeedSpec, feed_lines: DataFrame) -> DataFrame:
        """The lines that are not committed yet, without those of withdrawn loads.

        Only lines of loads that are delivered again are compared one by one; the
        others need no shuffle, which counts as pending lines are read several times.
        """
        checkpoint_root(self.spark)
        again = self._log(spec.feed).join(feed_lines.select(*LOAD).distinct(), LOAD, "left_semi").checkpoint()
        if again.isEmpty():
            return feed_lines
        known = self._read(self.lines_path(spec.feed)).join(again.where("not withdrawn"), ["run", *LOAD], "left_semi")
        more = feed_lines.join(again, LOAD, "left_semi").join(again.where("withdrawn"), LOAD, "left_anti")
        more = more.join(known.select(*LINE), LINE, "left_anti").checkpoint()
        fresh = feed_lines.join(again, LOAD, "left_anti")
        return fresh if more.isEmpty() else fresh.unionByName(more)

    def withdraw(self, specs: list[FeedSpec], faulty: Column) -> None:
        """Take the ``faulty`` loads, a condition on ``batch_id`` and ``landed_at``, out of all tables of the feeds.

        Afterwards everything reads as if these loads had never come, and they
        are not staged again.  Only lines whose key was first staged by a
        withdrawn load are judged again.  If any feed fails, none changes;
        loads that were withdrawn before are left alone.
        """
        run = new_run_id("withdrawal")
        taken = []
        for spec in specs:
            lines = self._visible(spec)
            loads = None if lines is None else self.commits(spec.feed).join(self.withdrawals(spec.feed), LOAD, "left_anti").where(faulty)
            if loads is None or loads.isEmpty():
                continue
            self._write_withdrawal(spec, lines, faulty, run)
            taken.append(loads.select("feed", F.lit(run).alias("run"), *LOAD, F.lit(True).alias("withdrawn")).distinct())
        if taken:
            reduce(DataFrame.union, taken).coalesce(1).write.mode("append").parquet(self.commits_path("all"))

    def _write_withdrawal(self, spec: FeedSpec, lines: DataFrame, faulty: Column, run: str) -> None:
        key = S.version_key(spec)
        gone, kept = lines.where(faulty), lines.where(~faulty)
        freed = gone.where("disposition = 'new'").select(*key).distinct()
        again = kept.where("disposition in ('duplicate', 'collision')").join(freed, key, "left_semi")
        again = again.withColumnsRenamed({"disposition": "old_disposition", "run": "line_run"})
        changed = S.judge(again, spec).where("disposition <> old_disposition")
        changes = f"{self.derived_path(CHANGES, spec.feed)}/run={run}"
        changed.select(*S.labelled_columns(spec), "old_disposition", "line_run").write.parquet(changes)
        changed = self.spark.read.parquet(changes)
        changed.select("line_run", *LINE).write.parquet(f"{self.derived_path(HIDDEN, spec.feed)}/run={run}")
        changed.select(*S.labelled_columns(spec)).write.partitionBy("disposition").parquet(f"{self.lines_path(spec.feed)}/run={run}")
        self._write_corrections(spec, run, [(gone, "disposition", -1), (changed, "old_disposition", -1), (changed, "disposition", 1)])

    def _write_corrections(self, spec: FeedSpec, run: str, parts: list[tuple[DataFrame, str, int]]) -> None:
        """Correct the load summary: each part's lines count ``n`` times for the disposition in its column."""
        counts = reduce(DataFrame.union, [rows.select(*LOAD, F.col(c).alias("disposition"), F.lit(n).alias("n")) for rows, c, n in parts])
        counts = counts.groupBy(*LOAD, "disposition").agg(F.sum("n").alias("lines"))
        counts.select(F.lit(spec.feed).alias("feed"), *LOAD, "disposition", "lines").write.parquet(f"{self.summary_path(spec.feed)}/run={run}")

    def replay(self, specs: list[FeedSpec], landed: Callable[[FeedSpec], DataFrame]) -> None:
        """Stage quarantined lines again, after a rule for reading the feeds was mended.

        ``landed`` gives a feed's lines as they are read now; lines that had no
        fault must read as before.  Afterwards all tables are as if the feeds had
        always been read that way: a mended line takes its place in load order, and
        lines that share its key are judged again.  Lines that were never staged
        stay out.  If any feed fails, none changes, and a second replay finds
        nothing to do.
        """
        run = new_run_id("replay")
        taken = []
        for spec in specs:
            lines = self._visible(spec)
            if lines is not None and self._write_replay(spec, lines, self._admitted(spec, landed(spec)), run):
                loads = self.spark.read.parquet(f"{self.lines_path(spec.feed)}/run={run}").select(*LOAD).distinct()
                taken.append(loads.select(F.lit(spec.feed).alias("feed"), F.lit(run).alias("run"), *LOAD, F.lit(False).alias("withdrawn")))
        if taken:
            reduce(DataFrame.union, taken).coalesce(1).write.mode("append").parquet(self.commits_path("all"))

    def _write_replay(self, spec: FeedSpec, lines: DataFrame, landed: DataFrame, run: str) -> bool:
        """Write the lines that a replay replaces and their successors; false if no faulty line reads differently."""
        checkpoint_root(self.spark)
        # keys with equal hashes are judged together, which changes nothing for either
        key = F.xxhash64(*S.version_key(spec))
        faulty = lines.where("raw is not null").select(*LINE, F.col("raw").alias("old_raw"), key.alias("old_key"))
        read = S.clean_lines(landed.join(faulty, LINE, "left_semi"), spec).select(*LINE, "raw", key.alias("key"))
        mended = faulty.join(read, LINE).where(~F.col("raw").eqNullSafe(F.col("old_raw"))).select("old_key", "key").distinct().checkpoint()
        if mended.isEmpty():
            return False
        keys = mended.select(F.explode(F.array("old_key", "key")).alias("key")).distinct()
        old = lines.withColumn("key", key).join(keys, "key", "left_semi")
        old = old.select(F.col("run").alias("line_run"), *LINE, F.col("disposition").alias("old_disposition")).checkpoint()
        old.select("line_run", *LINE).write.parquet(f"{self.derived_path(HIDDEN, spec.feed)}/run={run}")

        folder = f"{self.lines_path(spec.feed)}/run={run}"
        judged = S.classify(landed.join(old, LINE, "left_semi"), spec)
        judged.select(*S.labelled_columns(spec)).write.partitionBy("disposition").parquet(folder)
        new = self.spark.read.parquet(folder)
        changed = new.join(old, LINE).where("disposition <> old_disposition")
        changed.select(*S.labelled_columns(spec), "old_disposition", "line_run").write.parquet(f"{self.derived_path(CHANGES, spec.feed)}/run={run}")
        self._write_corrections(spec, run, [(old, "old_disposition", -1), (new, "disposition", 1)])
        return True
