"""ISO-8601 text for timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_utc(ts: Column) -> Column:
    """``2026-01-02T07:12:41Z``; a fraction is written only when the time has one."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("Z"))


def run_token(ts: Column) -> Column:
    """A timestamp as text fit for a folder name: ':' and '+' become '_'."""
    return F.translate(iso_utc(ts), ":+", "__")
