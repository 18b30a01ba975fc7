"""The JSON-lines archive of loaded edit rows, and replay from it.

Every routed human or bot row becomes one JSON object line: the 17 edit
fields (nulls written as null, times as ISO-8601 UTC text) and ``route``.
Lines are stored as text by ``ds`` (the run's date) and ``run_id``.  There are two ways
to write them:

* by run (``append_runs``, ``replace_runs``): all loads of an hour window share the window's run.  A load adds the lines
  that the run lacks, or replaces the run as a whole, and leaves other runs alone.  These lie under ``load_id=runs``.
* by load (``write_archive``): a micro-batch of a stream has a folder of its own, which a replay of it replaces.

Replaying the archive rebuilds both edit tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editlake.functions import variant as V
from editlake.functions.timefmt import iso_utc, run_token
from editlake.operators import conform
from editlake.operators.repeats import missing_rows
from editlake.schemas import EDIT_COLUMNS, EDIT_REQUIRED, EDIT_SCHEMA
from editlake.session import path_exists

_TIME_COLUMNS = {"event_timestamp", "publisher_ts", "ingested_at", "window_start"}


#: The folder of runs that several loads can write to.
SHARED_RUNS = "load_id=runs"


def window_run(window_start: Column) -> Column:
    """The run of an hour window, whenever and however often it is loaded."""
    return F.concat(F.lit("window__"), F.coalesce(run_token(window_start), F.lit("none")))


def archive_lines(routed_edits: DataFrame, run: Column | None = None) -> DataFrame:
    """Archive lines (``ds``, ``run_id``, ``line``) of routed human and bot rows.

    ``run`` names each row's run; by default a run is one hour window.  Its date is
    that of the window, or of the load where there is no window.
    """
    fields = [iso_utc(F.col(c)).alias(c) if c in _TIME_COLUMNS else F.col(c) for c in EDIT_COLUMNS]
    line = F.to_json(F.struct(*fields, F.col("route")), {"ignoreNullFields": "false"})
    run = window_run(F.col("window_start")) if run is None else run
    return routed_edits.select(
        F.date_format(F.coalesce("window_start", "ingested_at"), "yyyy-MM-dd").alias("ds"),
        F.translate(run, ":+", "__").alias("run_id"),
        line.alias("line"))


def _edit_lines(routed: DataFrame, run: Column | str | None) -> DataFrame:
    edits = routed.filter(F.col("route").isin("human", "bot"))
    return archive_lines(edits, F.lit(run) if isinstance(run, str) else run)


def _write_lines(lines: DataFrame, path: str, mode: str, overwrite: str = "static") -> None:
    # One run can be large, so that several tasks write it.
    (lines.hint("rebalance", "ds", "run_id").select("line", "ds", "run_id").write.mode(mode)
     .option("partitionOverwriteMode", overwrite).partitionBy("ds", "run_id").text(path))


def write_archive(routed: DataFrame, path: str, load_id: str, run: Column | str | None = None) -> None:
    """Archive the human and bot rows of a load in a folder of its own, which writing it again replaces.

    ``run`` names the run of each row (a column or one name for the whole load); by default a run is one hour window.
    """
    _write_lines(_edit_lines(routed, run), f"{path}/load_id={load_id}", "overwrite")


def _stored_runs(spark: SparkSession, path: str, runs: DataFrame) -> DataFrame:
    """The stored lines of the ``runs`` (``ds``, ``run_id``)."""
    schema = "value string, ds string, run_id string"
    first, last = runs.agg(F.min("ds"), F.max("ds")).first()
    # the dates prune folders, the join picks the runs
    return (spark.read.schema(schema).text(path).filter(F.col("ds").between(first, last))
            .join(runs, ["ds", "run_id"], "left_semi").select("ds", "run_id", F.col("value").alias("line")))


def append_runs(routed: DataFrame, path: str, run: Column | str | None = None) -> None:
    """Add a load's human and bot rows to their runs, each line as often as the load has it.

    Lines that a run holds from an earlier or overlapping load are not added again.
    """
    spark, target = routed.sparkSession, f"{path}/{SHARED_RUNS}"
    lines = _edit_lines(routed, run)
    if path_exists(spark, target):
        stored = _stored_runs(spark, target, lines.select("ds", "run_id").distinct())
        if not stored.isEmpty():
            lines = missing_rows(stored, lines)
    _write_lines(lines, target, "append")


def replace_runs(routed: DataFrame, path: str, windows: DataFrame) -> None:
    """Archive whole hour windows: their lines replace what their runs held; other runs stay as they are.

    ``windows`` has the ``window_start`` of everything loaded.  A window without human and bot rows writes nothing and loses
    the lines it had.
    """
    spark, target = routed.sparkSession, f"{path}/{SHARED_RUNS}"
    earlier, lines = path_exists(spark, target), _edit_lines(routed, None)
    _write_lines(lines, target, "overwrite", "dynamic")
    if not earlier:
        return
    hour = F.col("window_start")
    runs = windows.select(F.date_format(hour, "yyyy-MM-dd").alias("ds"), window_run(hour).alias("run_id")).distinct()
    # hours in which no record could be loaded are few
    for row in runs.join(lines.select("ds", "run_id").distinct(), ["ds", "run_id"], "left_anti").collect():
        folder = f"{target}/ds={row['ds']}/run_id={row['run_id']}"
        if path_exists(spark, folder):
            spark.createDataFrame([], "value string").write.mode("overwrite").text(folder)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archive lines as ``ds``, ``run_id``, ``line`` from an archive folder."""
    df = spark.read.text(path)
    return df.select(F.col("ds").cast("string"), F.col("run_id").cast("string"), F.col("value").alias("line"))


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Parse lines: ``_ok`` (a JSON object), ``route``, the 17 typed fields and ``line_error``.

    ``line_error`` names the first reason why the line breaks the declared schema, or is null.
    """
    v = F.col("_v")
    typed = []
    for field in EDIT_SCHEMA.fields:
        sub = V.key(v, field.name)
        if field.name in _TIME_COLUMNS:
            value = F.try_to_timestamp(V.as_string(sub), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
        else:
            value = F.try_variant_get(sub, "$", field.dataType.simpleString())
        typed.append(value.alias(field.name))
    parsed = V.with_json(lines, "line", "_v")
    return parsed.select(
        "ds", "run_id", "line", V.is_object(v).alias("_ok"), schema_error(v).alias("line_error"),
        V.as_string(V.key(v, "route")).alias("route"), *typed)


def archived_table() -> Column:
    """The edit table of a parsed line: by its route, else by the user name."""
    name_bot = F.coalesce(F.lower(F.col("user")).contains("bot"), F.lit(False))
    return (F.when(F.col("route") == "bot", F.lit("bot_edits"))
            .when(F.col("route") == "human", F.lit("human_edits"))
            .when(name_bot, F.lit("bot_edits"))
            .otherwise(F.lit("human_edits")))


def replay_archive(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edit rows rebuilt from archive lines, and the count of unreadable lines.

    Returns ``(rows, rejected)``: rows carry ``table_name`` and the 17
    columns (not yet reduced); ``rejected`` is one row with ``rejected_lines``.
    A line without ``route`` goes to the bot table when the lower-cased user
    name contains 'bot'.
    """
    parsed = parse_archive_lines(lines)
    rows = parsed.filter("_ok").select(archived_table().alias("table_name"), *EDIT_COLUMNS)
    rejected = parsed.agg(F.count_if(~F.col("_ok")).alias("rejected_lines"))
    return rows, rejected


def fits_field(value: Column, field: T.StructField) -> Column:
    """Whether a JSON value that is not null has the type that archived lines declare for ``field``."""
    if isinstance(field.dataType, T.LongType):
        return V.is_integer(value)
    if isinstance(field.dataType, T.BooleanType):
        return V.json_type(value) == "BOOLEAN"
    if isinstance(field.dataType, T.TimestampType):
        text = F.when(V.is_string(value), V.as_string(value))
        shaped = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z")
        return shaped & F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).isNotNull()
    return V.is_string(value)


def schema_error(parsed: Column) -> Column:
    """The first reason why a parsed line breaks the declared schema, or null when it fits."""
    violation = conform.schema_error(EDIT_SCHEMA, EDIT_REQUIRED, lambda field: V.key(parsed, field.name), fits_field, V.has_value)
    return F.when(~V.is_object(parsed), F.lit("not a JSON object")).otherwise(violation)


def audit_fields(lines: DataFrame, table_name: str) -> DataFrame:
    """Per declared field, in how many lines it is missing, null or of the wrong type.

    Lines that are not one JSON object, or repeat a key, are only counted as ``unreadable_lines``. There is
    one row per field even when there are no lines.
    """
    parsed = V.with_json(lines.select("line"), "line", "_v").select("_v", V.is_object(F.col("_v")).alias("_ok"))
    readable = F.when(F.col("_ok"), F.col("_v"))
    counts = [F.count_if("_ok").alias("readable_lines"), F.count_if(~F.col("_ok")).alias("unreadable_lines")]
    for field in EDIT_SCHEMA.fields:
        value = V.key(readable, field.name)
        fits = F.coalesce(fits_field(value, field), F.lit(False))
        counts.append(F.struct(
            F.lit(field.name).alias("field"), F.lit(field.name in EDIT_REQUIRED).alias("required"),
            F.count_if(F.col("_ok") & value.isNull()).alias("missing"),
            F.count_if(value.isNotNull() & F.is_variant_null(value)).alias("nulls"),
            F.count_if(V.has_value(value) & ~fits).alias("wrong_type")).alias(field.name))
    return (parsed.agg(*counts)
            .select("readable_lines", "unreadable_lines", F.explode(F.array(*EDIT_COLUMNS)).alias("f"))
            .select(F.lit(table_name).alias("table_name"), "f.field", "f.required", "readable_lines",
                    "unreadable_lines", "f.missing", "f.nulls", "f.wrong_type"))
