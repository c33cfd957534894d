"""Record shaping for feature tables and text exports: projection, event time, text columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_records(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select, rename and order columns: output name -> input column or expression, in mapping order."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in mapping.items()])


def stamp_event_time(df: DataFrame, at: dt.datetime, style: str = "iso", col: str = "event_time") -> DataFrame:
    """Add one constant event time to every record of a run.

    ``style='iso'`` gives text such as ``2021-06-03T14:05:00Z`` (to the
    second, UTC); ``style='epoch'`` gives float seconds since 1970. ``at``
    without a zone is taken as UTC.
    """
    moment = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    if style == "iso":
        value = F.lit(moment.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    elif style == "epoch":
        value = F.lit(float(moment.timestamp()))
    else:
        raise ValueError(f"unknown style {style!r}")
    return df.withColumn(col, value)


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column as text: arrays print as ``[0, 100, 2]``, structs and maps as JSON.

    Nulls stay null, so a string-typed table still tells missing from empty.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            out.append(c)
        elif isinstance(f.dataType, (T.StructType, T.MapType)):
            out.append(F.to_json(c).alias(f.name))
        else:
            out.append(c.cast("string").alias(f.name))
    return df.select(*out)
