"""Validate, enrich, classify and route raw change records.

Every step is a column expression over one parsed VARIANT per record, so a
whole load runs as one narrow projection (no shuffle, no Python per row) and
a record's outcome never depends on other records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.functions import variant as V
from editlake.functions.text import strip_ws
from editlake.schemas import EDIT_COLUMNS, ROUTED_COLUMNS

#: Constants stamped on every edit row of the wiki this deployment loads.
DEFAULT_WIKI = "lorewiki"
DEFAULT_SERVER_NAME = "lore.wiki.example"

#: Keys that must be present and non-empty for a record to load.
REQUIRED_KEYS = ("title", "user", "timestamp")
#: Keys checked for their JSON type, in the order errors are reported.
STRING_KEYS = ("title", "user", "comment", "timestamp")
INTEGER_KEYS = ("rcid", "revid", "ns", "userid", "oldlen", "newlen")
#: Keys read from a record.
RECORD_KEYS = STRING_KEYS + INTEGER_KEYS + ("type", "minor", "bot")
#: Keys whose JSON type is tested.
TYPED_KEYS = STRING_KEYS + INTEGER_KEYS + ("bot",)

#: An ISO-8601 UTC instant such as 2026-01-01T10:15:00Z.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

ERR_NOT_OBJECT = "not a JSON object"
ERR_MISSING_FIELDS = "missing required fields"
ERR_MISSING_ID = "missing event id"
ERR_BAD_TIMESTAMP = "schema violation: event_timestamp"

BOT_FLAG_MODES = ("truthy", "present")


def _k(name: str) -> str:
    return f"_k_{name}"


def _t(name: str) -> str:
    return f"_t_{name}"


def with_parsed(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Parse the payload once and expose each record key as a sub-variant.

    Adds ``_v`` (the record) and ``_k_<key>`` columns; the helpers below read
    them.  ``drop_parsed`` removes them again.
    """
    df = _once(V.with_json(df, payload, "_v"), {_k(name): V.key(F.col("_v"), name) for name in RECORD_KEYS})
    # The JSON type name of each tested key.
    return _once(df, {"_t_record": V.json_type(F.col("_v")),
                      **{_t(name): V.json_type(F.col(_k(name))) for name in TYPED_KEYS}})


def _once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns behind ``explode``, so that later filters and columns read them instead of copies."""
    made = F.explode(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))).alias("_made")
    return df.select("*", made).select(*df.columns, "_made.*")


def drop_parsed(df: DataFrame) -> DataFrame:
    return df.drop("_v", "_t_record", *[_k(n) for n in RECORD_KEYS], *[_t(n) for n in TYPED_KEYS])


def parse_event_time(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))


def error_column() -> Column:
    """The first reason a parsed record cannot load, or null when it can."""
    k = {name: F.col(_k(name)) for name in RECORD_KEYS}
    t = {name: F.col(_t(name)) for name in TYPED_KEYS}
    expr = F.when(~V.is_object(F.col("_v"), F.col("_t_record")), F.lit(ERR_NOT_OBJECT))
    required = None
    for name in REQUIRED_KEYS:
        ok = V.truthy(k[name], t[name])
        required = ok if required is None else (required & ok)
    expr = expr.when(~required, F.lit(ERR_MISSING_FIELDS))
    for name in STRING_KEYS:
        expr = expr.when(V.has_value(k[name]) & ~V.is_string(k[name], t[name]), F.lit(f"invalid type: {name}"))
    for name in INTEGER_KEYS:
        expr = expr.when(V.has_value(k[name]) & ~V.is_integer(k[name], t[name]), F.lit(f"invalid type: {name}"))
    expr = expr.when(~V.has_value(k["rcid"]), F.lit(ERR_MISSING_ID))
    expr = expr.when(parse_event_time(V.as_string(k["timestamp"])).isNull(), F.lit(ERR_BAD_TIMESTAMP))
    return expr


def validate_changes(raw: DataFrame) -> DataFrame:
    """Every raw row with ``error``: the one reason it is rejected, or null."""
    cols = raw.columns
    return drop_parsed(with_parsed(raw).withColumn("error", error_column())).select(*cols, "error")


def edit_columns(wiki: str = DEFAULT_WIKI, server_name: str = DEFAULT_SERVER_NAME) -> dict[str, Column]:
    """The 17 edit-table columns built from a parsed (valid) record."""
    k = {name: F.col(_k(name)) for name in RECORD_KEYS}
    title = V.as_string(k["title"])
    return {
        "event_id": V.as_long(k["rcid"]).cast("string"),
        "revision_id": V.as_long(k["revid"]),
        "wiki": F.lit(wiki),
        "title": title,
        "normalized_title": strip_ws(title),
        "namespace": V.as_long(k["ns"]),
        "event_type": F.when(k["type"].isNull(), F.lit("")).otherwise(V.as_string(k["type"])),
        "user": V.as_string(k["user"]),
        "user_is_anon": F.coalesce(V.as_long(k["userid"]) == 0, F.lit(False)),
        "byte_delta": (F.coalesce(V.as_long(k["newlen"]), F.lit(0))
                       - F.coalesce(V.as_long(k["oldlen"]), F.lit(0))).cast("bigint"),
        "is_minor": V.is_present(k["minor"]),
        "comment": F.substring(F.coalesce(V.as_string(k["comment"]), F.lit("")), 1, 500),
        "server_name": F.lit(server_name),
        "event_timestamp": parse_event_time(V.as_string(k["timestamp"])),
        "publisher_ts": F.col("ingested_at"),
        "ingested_at": F.col("ingested_at"),
        "window_start": F.col("window_start"),
    }


def bot_column(bot_flag: str = "truthy") -> Column:
    """Bot when the lower-cased name contains 'bot' or the bot flag counts."""
    if bot_flag not in BOT_FLAG_MODES:
        raise ValueError(f"bot_flag must be one of {BOT_FLAG_MODES}, got {bot_flag!r}")
    flag = F.col(_k("bot"))
    counts = V.truthy(flag, F.col(_t("bot"))) if bot_flag == "truthy" else V.is_present(flag)
    name_says = F.coalesce(F.lower(V.as_string(F.col(_k("user")))).contains("bot"), F.lit(False))
    return name_says | counts


def enrich_changes(valid: DataFrame, wiki: str = DEFAULT_WIKI,
                   server_name: str = DEFAULT_SERVER_NAME) -> DataFrame:
    """The 17 edit columns of each loadable record (rows already validated)."""
    cols = edit_columns(wiki, server_name)
    return with_parsed(valid).select(*[cols[c].alias(c) for c in EDIT_COLUMNS])


def loadable_changes(raw: DataFrame) -> DataFrame:
    """Raw rows that pass validation, parsed (``_v``/``_k_*`` columns kept)."""
    return with_parsed(raw).filter(error_column().isNull())


def classify_bots(raw: DataFrame, bot_flag: str = "truthy") -> DataFrame:
    """Label each loadable raw record: event_id, user, ingested_at, is_bot."""
    k_user, k_rcid = F.col(_k("user")), F.col(_k("rcid"))
    return loadable_changes(raw).select(
        V.as_long(k_rcid).cast("string").alias("event_id"),
        V.as_string(k_user).alias("user"),
        F.col("ingested_at"),
        bot_column(bot_flag).alias("is_bot"),
    )


def with_route(raw: DataFrame, bot_flag: str = "truthy") -> DataFrame:
    """Parsed raw rows plus ``error`` and ``route`` (dead_letter, bot or human)."""
    df = with_parsed(raw).withColumn("error", error_column())
    route = (F.when(F.col("error").isNotNull(), F.lit("dead_letter"))
             .when(bot_column(bot_flag), F.lit("bot"))
             .otherwise(F.lit("human")))
    return df.withColumn("route", route)


def routed_columns(wiki: str = DEFAULT_WIKI, server_name: str = DEFAULT_SERVER_NAME,
                   payload: str = "payload") -> list[Column]:
    """Output columns of a routed row, from a frame produced by ``with_route``."""
    dead = F.col("route") == F.lit("dead_letter")
    cols = edit_columns(wiki, server_name)
    out = [F.col("route")]
    for name in EDIT_COLUMNS:
        if name == "ingested_at":
            out.append(F.col("ingested_at"))
        else:
            out.append(F.when(~dead, cols[name]).alias(name))
    out.append(F.when(dead, F.col(payload)).alias("raw_payload"))
    out.append(F.col("error"))
    return out


def route_changes(raw: DataFrame, wiki: str = DEFAULT_WIKI, server_name: str = DEFAULT_SERVER_NAME,
                  bot_flag: str = "truthy", keep: tuple[str, ...] = ()) -> DataFrame:
    """Send every raw record to exactly one route: human, bot or dead_letter.

    Edit rows carry the 17 edit columns; dead letters carry the payload as
    received, the error and ingested_at.  ``keep`` passes extra input columns
    (such as a landing id) through in front.
    """
    routed = with_route(raw, bot_flag)
    return routed.select(*[F.col(c) for c in keep], *routed_columns(wiki, server_name))


def route_counts(raw: DataFrame, bot_flag: str = "truthy") -> DataFrame:
    """Fetched, human, bot and dead-letter counts per run (window_start, ingested_at)."""
    routed = with_route(raw, bot_flag).select("window_start", "ingested_at", "route")
    return (routed.groupBy("window_start", "ingested_at")
            .agg(F.count(F.lit(1)).alias("fetched"),
                 F.count_if(F.col("route") == "human").alias("human"),
                 F.count_if(F.col("route") == "bot").alias("bot"),
                 F.count_if(F.col("route") == "dead_letter").alias("dead_letter")))


def run_hour(logical_time) -> Column:
    """The hour window that a run with this logical time loads."""
    return F.date_trunc("hour", F.lit(logical_time).cast("timestamp"))


def assign_window(df: DataFrame, logical_time) -> DataFrame:
    """Stamp rows with the run's hour: ``window_start`` is the logical time floored to the hour."""
    return df.withColumn("window_start", run_hour(logical_time))


def select_window(raw: DataFrame, types: tuple[str, ...] = ("edit", "new")) -> DataFrame:
    """Records of an allowed type whose time lies inside their run's hour (both ends)."""
    cols = raw.columns
    df = with_parsed(raw)
    ts = parse_event_time(V.as_string(F.col(_k("timestamp"))))
    kind = F.when(V.is_string(F.col(_k("type"))), V.as_string(F.col(_k("type"))))
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    keep = (V.is_object(F.col("_v"), F.col("_t_record")) & kind.isin(*types)
            & (ts >= F.col("window_start")) & (ts <= end))
    return df.filter(F.coalesce(keep, F.lit(False))).select(*cols)


def routed_edits(raw: DataFrame, route: str, wiki: str = DEFAULT_WIKI, server_name: str = DEFAULT_SERVER_NAME,
                 bot_flag: str = "truthy") -> DataFrame:
    """The 17 edit columns of the raw records sent to ``route`` ('human' or 'bot')."""
    cols = edit_columns(wiki, server_name)
    return (with_route(raw, bot_flag).filter(F.col("route") == route)
            .select(*[cols[c].alias(c) for c in EDIT_COLUMNS]))


def edit_rows(routed: DataFrame, route: str) -> DataFrame:
    """The 17 edit columns of already routed rows sent to ``route``."""
    return routed.filter(F.col("route") == route).select(*EDIT_COLUMNS)


def dead_letter_rows(routed: DataFrame, *keep: str) -> DataFrame:
    """The dead letters among routed rows, with any ``keep`` columns."""
    return routed.filter(F.col("route") == "dead_letter").select("raw_payload", "error", "ingested_at", *keep)


__all__ = [
    "DEFAULT_WIKI", "DEFAULT_SERVER_NAME", "validate_changes", "enrich_changes", "classify_bots",
    "route_changes", "route_counts", "select_window", "edit_rows", "routed_edits", "dead_letter_rows",
    "with_route", "routed_columns", "ROUTED_COLUMNS",
]
