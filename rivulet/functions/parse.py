"""Parsing click lines such as ``user, ./page, 1777852920980``.

Lines come from message logs written by several producers, so the parser is
lenient where the format allows and strict where a value must be a number:
one leading byte order mark is dropped, fields are split on commas and
trimmed like Java trims, fields after the third are ignored, and the third
field must be an optional sign and 1 to 19 digits that fit a BIGINT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.strings import java_trim

#: Third field of a click line: optional sign, then 1 to 19 decimal digits.
TIME_FIELD_PATTERN = r"^[+-]?[0-9]{1,19}$"


def click_fields(value: str | Column) -> Column:
    """Struct (user_name, url, ts_ms) parsed from a line; null when the line
    does not parse."""
    v = F.col(value) if isinstance(value, str) else value
    fields = F.split(F.regexp_replace(v, r"^\uFEFF", ""), ",", -1)
    user = java_trim(F.get(fields, 0))
    url = java_trim(F.get(fields, 1))
    ts_text = java_trim(F.get(fields, 2))
    ts = F.when(ts_text.rlike(TIME_FIELD_PATTERN), ts_text.try_cast("bigint"))
    ok = v.isNotNull() & (F.size(fields) >= 3) & ts.isNotNull()
    return F.when(ok, F.struct(user.alias("user_name"), url.alias("url"), ts.alias("ts_ms")))


def parse_clicks(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split records into parsed clicks and quarantined records.

    Returns ``(clicks, rejects)``. ``clicks`` has ``user_name, url, ts_ms``
    followed by the ``keep`` columns; ``rejects`` has the ``keep`` columns and
    the raw value. Every input row lands in exactly one of the two.
    """
    keep = list(keep or [])
    parsed = df.select(*keep, F.col(value_col).alias("_raw"), click_fields(value_col).alias("_click"))
    clicks = parsed.where(F.col("_click").isNotNull()).select("_click.*", *keep)
    rejects = parsed.where(F.col("_click").isNull()).select(*keep, F.col("_raw").alias(value_col))
    return clicks, rejects


def render_click(user: str | Column = "user_name", url: str | Column = "url",
                 ts: str | Column = "ts_ms") -> Column:
    """Render a click as ``user, url, ts`` with a null URL as an empty field."""
    u = F.col(user) if isinstance(user, str) else user
    r = F.col(url) if isinstance(url, str) else url
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.concat_ws(", ", F.coalesce(u, F.lit("")), F.coalesce(r, F.lit("")), t.cast("string"))
