"""Flattening nested records into prefixed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flat_columns(schema: T.StructType, prefix: str = "", sep: str = "_", path: Column | None = None) -> list[Column]:
    """Columns that expand every nested struct field into `parent<sep>field`, recursively.

    Arrays and other non-struct values stay as they are; an absent key is NULL.
    """
    out: list[Column] = []
    for field in schema.fields:
        col = F.col(field.name) if path is None else path.getField(field.name)
        name = f"{prefix}{sep}{field.name}" if prefix else field.name
        if isinstance(field.dataType, T.StructType):
            out.extend(flat_columns(field.dataType, name, sep, col))
        else:
            out.append(col.alias(name))
    return out


def flatten(df: DataFrame, sep: str = "_", keep: list[str] | None = None) -> DataFrame:
    """Flatten every struct column of `df` in one projection; `keep` columns go first untouched."""
    keep = keep or []
    rest = T.StructType([f for f in df.schema.fields if f.name not in keep])
    return df.select(*keep, *flat_columns(rest, sep=sep))


def prefixed_struct(col: str, fields: list[str], prefix: str | None = None) -> list[Column]:
    """Selected fields of one struct column as `<prefix>_<field>` columns."""
    prefix = prefix or col
    return [F.col(col).getField(f).alias(f"{prefix}_{f}") for f in fields]
