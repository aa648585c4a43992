"""Incremental staging of a feed: clean, label and compare with what is staged.

Every feed line gets exactly one *disposition*, first match wins:

``batch_repeat``
    its raw key (null equal to null) was on an earlier line of the same load,
    or - for keys with a numeric part - its cleaned key equals that of an
    earlier line of the load that was neither a repeat nor rejected;
``rejected``
    a key part is null, a number does not parse or leaves 32 bits, or text is
    over-wide in a feed that does not truncate;
``new``
    its cleaned key is not staged before this load;
``duplicate``
    a staged line with that key has identical cleaned values;
``collision``
    the key is staged with other values (the staged line is never replaced).

A *load* is one arrival of a file, ``(batch_id, landed_at)``; loads apply in
order of ``landed_at`` then ``batch_id``, lines in ``line_no`` order.

The whole history of loads is labelled in one plan instead of one job per
load.  A key's staged versions are exactly the candidate lines of the first
load that holds the key.  All lines that can meet - those of one key - are dealt
to one task as they were delivered, so every line moves once, and are parsed and
compared there.

A key (or a group of identical copies) with very many lines would keep one task
busy, so such lines are labelled by aggregates instead: the first load of each
(key, digest) version and of each key.  These collapse before they move, and the
joins back are plain equi-joins that adaptive execution can split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import cleaning as C
from emporium.session import checkpoint_root
from emporium.specs import DOUBLE, INT, LANDING_COLUMNS, MONEY, TEXT, FeedSpec

DISPOSITIONS = ("new", "duplicate", "collision", "batch_repeat", "rejected")

_LOAD = ("batch_id", "landed_at")

# Lines of one key beyond which they are shared out among tasks.
HOT_LINES = 200_000


def _load_position() -> Column:
    """Position of a line's load: arrival time, then cycle id, as one number.

    The arrival time in microseconds (time-zone free, from the calendar day and
    the time of day) is shifted left of the cycle id, giving a decimal(38,0)
    whose order is the load order.  A single fixed-width number keeps the
    ``min`` aggregates on the hash-aggregate path (a struct would force a
    sort-based aggregate).
    """
    ts = F.col("landed_at")
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("decimal(38,0)")
    micros = (
        days * 86_400_000_000
        + F.hour(ts).cast("decimal(38,0)") * 3_600_000_000
        + F.minute(ts).cast("decimal(38,0)") * 60_000_000
        + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("decimal(38,0)")
    )
    shift = F.lit(str(10**20)).cast("decimal(38,0)")
    cycle = F.col("batch_id").cast("decimal(38,0)") + F.lit(str(2**63)).cast("decimal(38,0)")
    return (micros * shift + cycle).cast("decimal(38,0)")


def _before_everything() -> Column:
    # Position of rows staged by earlier runs: before any load.
    return F.lit(str(-(10**37))).cast("decimal(38,0)")


def clean_lines(lines: DataFrame, spec: FeedSpec, also: tuple[str, ...] = ()) -> DataFrame:
    """Add cleaned values, failed column names, the digest and key encodings.

    Output: landing columns, the data columns (cleaned; failed ones null),
    ``failed_columns`` (array, declared order), ``raw`` (JSON text of the
    original values, rejected lines only), ``row_hash``, and the internal
    ``_rawkey`` / ``_ckey`` key encodings, and the columns named in ``also`` as they are.

    The work is split into three projections - parse, decide, encode - so each
    regular expression and cast is evaluated once per value and referenced by
    name afterwards, instead of being repeated inside every expression that
    needs it.  All three run in the same whole-stage generated code.
    """
    present = set(lines.columns)
    passed = [*LANDING_COLUMNS, *also]
    raw_name = {c.name: f"_raw_{c.name}" for c in spec.columns}

    # 1. parse: raw texts plus the per-value facts every later rule needs
    parsed: list[Column] = [F.col(c) for c in passed]
    for col in spec.columns:
        r = F.col(col.name) if col.name in present else F.lit(None).cast("string")
        parsed.append(r.alias(raw_name[col.name]))
        if col.kind in (INT, DOUBLE, MONEY):
            parsed.append(C.is_number_text(r).alias(f"_num_{col.name}"))
            parsed.append(C.is_blank_or_null(r).alias(f"_blank_{col.name}"))
            parsed.append(C.strip_ws(r).try_cast("decimal(38,18)").alias(f"_dec_{col.name}"))
    df = lines.select(*parsed)

    # 2. decide: the cleaned value and whether the value fails its rule
    decided: list[Column] = [F.col(c) for c in passed] + [F.col(n) for n in raw_name.values()]
    pre_cut: dict[str, Column] = {}
    for col in spec.columns:
        r = F.col(raw_name[col.name])
        if col.kind in (INT, DOUBLE, MONEY):
            num, blank, dec = F.col(f"_num_{col.name}"), F.col(f"_blank_{col.name}"), F.col(f"_dec_{col.name}")
            if col.kind == INT:
                whole = dec.try_cast("bigint")
                fits = whole.between(C.INT_MIN, C.INT_MAX)
                value = F.when(num & fits, whole.cast("int"))
                fail = ~blank & (~num | ~F.coalesce(fits, F.lit(False)))
            elif col.kind == DOUBLE:
                value = F.when(num, C.strip_ws(r).try_cast("double"))
                fail = ~blank & ~num
            else:
                value = F.when(num, F.round(dec, 2).try_cast("decimal(10,2)"))
                fail = ~blank & value.isNull()
        else:
            value = r
            fail = F.lit(False) if (spec.truncate or col.width is None) else C.too_long(r, col.width)
        pre_cut[col.name] = value
        if col.kind == TEXT and col.width is not None and spec.truncate:
            value = C.cut(r, col.width)
        if col.name in spec.key:
            fail = fail | value.isNull()
        decided += [fail.alias(f"_fail_{col.name}"), value.alias(f"_val_{col.name}")]
        if spec.key_has_number and col.name in spec.key:
            decided.append(pre_cut[col.name].alias(f"_pre_{col.name}"))
    df = df.select(*decided)

    # 3. encode: cleaned columns, failed names, digests and the quarantine text
    failed_names = F.array_compact(
        F.array(*[F.when(F.col(f"_fail_{c.name}"), F.lit(c.name)) for c in spec.columns])
    )
    cleaned = {c.name: F.when(~F.col(f"_fail_{c.name}"), F.col(f"_val_{c.name}")) for c in spec.columns}
    raw = {c.name: F.col(raw_name[c.name]) for c in spec.columns}
    if spec.hash_raw:
        digest = C.row_digest([(raw[c.name], TEXT) for c in spec.columns])
    else:
        digest = C.row_digest([(F.col(c.name), c.kind) for c in spec.columns])
    raw_json = F.to_json(
        F.struct(*[raw[c.name].alias(c.name) for c in spec.columns]),
        {"ignoreNullFields": "false"},
    )
    rejected = F.greatest(*[F.col(f"_fail_{c.name}") for c in spec.columns], F.lit(False))
    encoded = df.select(
        *[F.col(c) for c in passed],
        *[cleaned[c.name].alias(c.name) for c in spec.columns],
        *raw.values(),
        *([F.col(f"_pre_{k}") for k in spec.key] if spec.key_has_number else []),
        failed_names.alias("failed_columns"),
        F.when(rejected, raw_json).alias("raw"),
    )
    return encoded.select(
        *[F.col(c) for c in passed],
        *[F.col(c.name) for c in spec.columns],
        "failed_columns",
        "raw",
        digest.alias("row_hash"),
        C.row_digest([(raw[k], TEXT) for k in spec.key]).alias("_rawkey") if spec.key else F.lit(None).alias("_rawkey"),
        (
            C.row_digest([(F.col(f"_pre_{k}"), spec.column(k).kind) for k in spec.key])
            if spec.key_has_number
            else F.lit(None).cast("string")
        ).alias("_ckey"),
    )


def _spread(lines: DataFrame) -> DataFrame:
    """Deal the lines out evenly.

    A feed may come as a few large files that only a few tasks can read, while
    parsing is the costly part of staging.
    """
    return lines.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _materialized(df: DataFrame) -> DataFrame:
    """Write the cleaned lines once to the shared checkpoint folder.

    Every later step (first-line flags, version facts, the joins back) reads
    the cleaned lines again; without this each of those branches would rerun
    the scan and all the parsing expressions.  A reliable checkpoint also
    cuts the lineage, so a lost executor costs a re-read, not a re-parse.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _first_line_flag(df: DataFrame, group: list[str], flag: str) -> DataFrame:
    """Mark the first line (lowest line_no) of each group of a load.

    Computed as a partially aggregated ``min`` joined back, so a group that
    holds a large share of the lines is collapsed before the shuffle.
    """
    firsts = df.groupBy(*group).agg(F.min("line_no").alias("_first"))
    return (
        df.join(firsts, group, "inner")
        .withColumn(flag, F.col("line_no") == F.col("_first"))
        .drop("_first")
    )


def _meeting(spec: FeedSpec, columns: list[str]) -> Column | None:
    """A number that lines have in common if they can meet: a hash of the key's texts, or of all values.

    None if only parsed values tell which lines meet.  Lines whose key lacks a text
    are rejected, and meet only those of their own load.
    """
    if not spec.key:
        values = [(F.col(c.name) if c.name in columns else F.lit(None).cast("string"), TEXT) for c in spec.columns]
        return F.xxhash64(C.row_digest(values)) if spec.hash_raw else None
    parts = [spec.column(k) for k in spec.key if spec.column(k).kind == TEXT and k in columns]
    if not parts:
        return None
    texts = [C.cut(F.col(c.name), c.width) if spec.truncate and c.width is not None else F.col(c.name) for c in parts]
    lacking = reduce(Column.__or__, [t.isNull() for t in texts])
    return F.when(lacking, F.xxhash64(*_LOAD)).otherwise(F.xxhash64(*texts))


def classify(lines: DataFrame, spec: FeedSpec, history: DataFrame | None = None) -> DataFrame:
    """Label every feed line with its disposition.

    ``lines`` holds the landing columns and the raw feed texts (extra columns
    are ignored, missing data columns read as null).  ``history`` is the stage
    table as committed by earlier runs (data columns plus ``md5_hash``); its
    rows count as staged before every load of ``lines``.

    Output columns: landing columns, ``disposition``, the cleaned data columns,
    ``row_hash``, ``failed_columns`` and ``raw`` (for the quarantine), and the
    generated id column for feeds without a key.
    """
    meeting = _meeting(spec, lines.columns)
    if meeting is None:
        return _classify_hot(lines, spec, history)
    lines = lines.select(*LANDING_COLUMNS, *[n for n in spec.names if n in lines.columns], meeting.alias("_meeting"))
    sizes = lines.groupBy("_meeting").agg(F.count(F.lit(1)).alias("lines"))
    hot = [r["_meeting"] for r in sizes.where(F.col("lines") > HOT_LINES).collect()]
    if not hot:
        return _classify_together(lines, spec, history)
    is_hot = F.col("_meeting").isin(hot)
    return _classify_together(lines.where(~is_hot), spec, history).unionByName(_classify_hot(lines.where(is_hot), spec, history))


def _classify_together(lines: DataFrame, spec: FeedSpec, history: DataFrame | None) -> DataFrame:
    """Label lines in the task that all lines with their ``_meeting`` are dealt to."""
    lines = lines.withColumn("_before", F.lit(None).cast("string"))
    if history is not None:
        # staged rows have whole keys, so their loads don't matter
        meeting = _meeting(spec, lines.columns) if spec.key else F.xxhash64("md5_hash")
        keys = [F.col(k).cast("string").alias(k) for k in spec.key]
        known = history.withColumns({c: F.lit(None).cast("string") for c in _LOAD})
        known = known.select(*keys, F.col("md5_hash").alias("_before"), meeting.alias("_meeting"))
        known = known.join(lines.select("_meeting").distinct(), "_meeting", "left_semi")
        lines = lines.unionByName(known, allowMissingColumns=True)
    df = clean_lines(lines.repartition("_meeting"), spec, ("_meeting", "_before"))
    earlier = F.col("_before").isNotNull()
    df = df.withColumn("row_hash", F.coalesce("_before", "row_hash"))

    # each list of columns begins with the next one, so that one sort serves all
    key = ["_meeting", *version_key(spec)]
    pre = F.when(F.size("failed_columns") > 0, F.lit("rejected"))
    if spec.key:
        same_key = [*key, *_LOAD, "_ckey"]
        first = F.min("line_no").over(Window.partitionBy(*same_key, "_rawkey"))
        df = df.withColumn("_pre", F.when(F.col("line_no") > first, F.lit("batch_repeat")).otherwise(pre))
        if spec.key_has_number:
            first = F.min(F.when(F.col("_pre").isNull(), F.col("line_no"))).over(Window.partitionBy(*same_key))
            df = df.withColumn("_pre", F.when(F.col("_pre").isNull() & (F.col("line_no") > first), F.lit("batch_repeat")).otherwise(F.col("_pre")))
    else:
        df = df.withColumn("_pre", pre)
    judged = earlier | F.col("_pre").isNull()
    load = F.struct(~earlier, "landed_at", "batch_id")
    of_key = Window.partitionBy(*key)
    df = df.withColumn("_first", F.min(F.when(judged, load)).over(of_key))
    df = df.withColumn("_staged", F.collect_set(F.when(judged & (load == F.col("_first")), F.col("row_hash"))).over(of_key))
    disposition = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(load == F.col("_first"), F.lit("new"))
        .when(F.array_contains("_staged", F.col("row_hash")), F.lit("duplicate"))
        .otherwise(F.lit("collision"))
    )
    return _finish(df.where(~earlier).withColumn("disposition", disposition), spec)


def _classify_hot(lines: DataFrame, spec: FeedSpec, history: DataFrame | None) -> DataFrame:
    """Label lines by aggregates, however many have the same key."""
    df = _materialized(clean_lines(_spread(lines), spec))
    rejected = F.size("failed_columns") > 0

    if not spec.key:  # identical lines of one load all stay
        settled = df.where(rejected).withColumn("disposition", F.lit("rejected"))
        return _finish(judge(df.where(~rejected), spec, history).unionByName(settled, allowMissingColumns=True), spec)

    df = _first_line_flag(df, [*_LOAD, "_rawkey"], "_raw_first")
    pre = F.when(~F.col("_raw_first"), F.lit("batch_repeat")).when(rejected, F.lit("rejected"))
    if spec.key_has_number:
        open_lines = df.where(pre.isNull())
        settled = df.where(pre.isNotNull()).withColumn("_clean_first", F.lit(True))
        df = _first_line_flag(open_lines, [*_LOAD, "_ckey"], "_clean_first").unionByName(settled)
        pre = pre.when(~F.col("_clean_first"), F.lit("batch_repeat"))
    df = df.withColumn("_pre", pre)

    settled = df.where(F.col("_pre").isNotNull()).withColumn("disposition", F.col("_pre"))
    judged = judge(df.where(F.col("_pre").isNull()), spec, history)
    return _finish(judged.unionByName(settled, allowMissingColumns=True), spec)


def version_key(spec: FeedSpec) -> list[str]:
    """What tells staged lines apart: the key, or all values (their digest) for feeds without one."""
    return list(spec.key) or ["row_hash"]


def judge(candidates: DataFrame, spec: FeedSpec, history: DataFrame | None = None) -> DataFrame:
    """Lines that carry a version of their key, each with its ``disposition`` by the loads before its own.

    Only the part of the ``history`` that has one of their keys takes part.
    Where few lines are judged, adaptive execution broadcasts their keys, and
    the history is filtered as it is read instead of being shuffled.
    """
    key = version_key(spec)
    version = list(dict.fromkeys([*key, "row_hash"]))
    versions = candidates.select(*version, _load_position().alias("_load"))
    if history is not None:
        known = history.withColumnRenamed("md5_hash", "row_hash").select(*version)
        known = known.join(candidates.select(*key).distinct(), key, "left_semi")
        versions = versions.unionByName(known.withColumn("_load", _before_everything()))
    by_version = versions.groupBy(*version).agg(F.min("_load").alias("_fv"))
    by_key = by_version.groupBy(*key).agg(F.min("_fv").alias("_fk"))
    staged = by_version.join(by_key, key, "inner").select(*version, "_fk", (F.col("_fv") == F.col("_fk")).alias("_staged"))
    return candidates.join(staged, version, "inner").withColumn(
        "disposition",
        F.when(_load_position() == F.col("_fk"), F.lit("new"))
        .when(F.col("_staged"), F.lit("duplicate"))
        .otherwise(F.lit("collision")),
    )


def _finish(df: DataFrame, spec: FeedSpec) -> DataFrame:
    cols = [*LANDING_COLUMNS, "disposition"]
    if spec.generated_id:
        cols.append(
            C.uuid_from(F.col("batch_id"), F.col("landed_at"), F.col("line_no")).alias(spec.generated_id)
        )
    cols += [*spec.names, "row_hash", "failed_columns", "raw"]
    return df.select(*cols)


def labelled_columns(spec: FeedSpec) -> list[str]:
    """All columns of a labelled result, in order (what a staging run stores)."""
    cols = [*LANDING_COLUMNS, "disposition"]
    if spec.generated_id:
        cols.append(spec.generated_id)
    return cols + spec.names + ["row_hash", "failed_columns", "raw"]


def output_columns(spec: FeedSpec) -> list[str]:
    """Columns of a staging result as reported to users, in order."""
    cols = [*LANDING_COLUMNS, "disposition"]
    if spec.generated_id:
        cols.append(spec.generated_id)
    return cols + spec.names + ["row_hash"]


def staged_rows(labelled: DataFrame, spec: FeedSpec) -> DataFrame:
    """Stage-table rows (the new lines) with the audit columns."""
    cols = [c for c, _ in spec.stage_columns if c not in ("md5_hash", "dv_load_timestamp")]
    return labelled.where(F.col("disposition") == "new").select(
        *cols,
        F.col("row_hash").alias("md5_hash"),
        F.col("landed_at").alias("dv_load_timestamp"),
    )


def archived_rows(labelled: DataFrame, spec: FeedSpec) -> DataFrame:
    """Archive rows: duplicate and collision lines with their load time."""
    cols = [c for c, _ in spec.stage_columns if c not in ("md5_hash", "dv_load_timestamp")]
    return labelled.where(F.col("disposition").isin("duplicate", "collision")).select(
        *cols,
        F.col("row_hash").alias("md5_hash"),
        F.col("landed_at").alias("dv_load_timestamp"),
    )


def quarantined_rows(labelled: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rejected lines with the names of the failed columns and the original values."""
    return labelled.where(F.col("disposition") == "rejected").select(
        F.lit(spec.feed).alias("feed"),
        *LANDING_COLUMNS,
        "failed_columns",
        "raw",
    )


def load_counts(labelled: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per load and disposition that occurs, with its line count."""
    return labelled.groupBy("batch_id", "landed_at", "disposition").agg(
        F.count(F.lit(1)).alias("lines")
    ).select(F.lit(spec.feed).alias("feed"), "batch_id", "landed_at", "disposition", "lines")
