"""Row normalisation to the keyed table's cell types, with a null policy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRING_LIST = T.ArrayType(T.StringType())
STRING_LIST_LIST = T.ArrayType(T.ArrayType(T.StringType()))

NULL_TEXT = "null_text"
NULL_LIST = "null_list"
NULL_ELEMENT = "null_element"
NULL_INNER_ELEMENT = "null_inner_element"


def _text_kind(dtype: T.DataType) -> str | None:
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    if isinstance(dtype, T.ArrayType) and isinstance(
        dtype.elementType, (T.StringType, T.VarcharType, T.CharType)
    ):
        return "list"
    if (
        isinstance(dtype, T.ArrayType)
        and isinstance(dtype.elementType, T.ArrayType)
        and isinstance(dtype.elementType.elementType, (T.StringType, T.VarcharType, T.CharType))
    ):
        return "list_of_lists"
    return None


def text_columns(df: DataFrame) -> list[tuple[str, str]]:
    """(column, kind) for text, list-of-text and list-of-list-of-text columns."""
    out = []
    for f in df.schema.fields:
        kind = _text_kind(f.dataType)
        if kind:
            out.append((f.name, kind))
    return out


def violations(df: DataFrame, columns: Sequence[tuple[str, str]] | None = None) -> Column:
    """Array of ``struct(column, reason)`` for every strict-policy fault of a row.

    Reasons: ``null_text`` (null text), ``null_list`` (null list),
    ``null_element`` (null element of a list, or null inner list),
    ``null_inner_element`` (null inside an inner list). Empty lists are fine.
    """
    columns = text_columns(df) if columns is None else columns
    faults = []
    for name, kind in columns:
        c = F.col(name)

        def fault(cond: Column, reason: str, name: str = name) -> Column:
            return F.when(cond, F.struct(F.lit(name).alias("column"), F.lit(reason).alias("reason")))

        if kind == "text":
            faults.append(fault(c.isNull(), NULL_TEXT))
        else:
            faults.append(fault(c.isNull(), NULL_LIST))
            faults.append(fault(F.exists(c, lambda x: x.isNull()), NULL_ELEMENT))
            if kind == "list_of_lists":
                faults.append(
                    fault(
                        F.exists(c, lambda inner: F.exists(inner, lambda x: x.isNull())),
                        NULL_INNER_ELEMENT,
                    )
                )
    if not faults:
        return F.array().cast(
            "array<struct<column:string,reason:string>>"
        )
    return F.filter(F.array(*faults), lambda x: x.isNotNull())


def normalize_rows(df: DataFrame, nulls: str = "keep") -> DataFrame:
    """Cast text cells to text and lists of text; pass other types through.

    ``nulls="keep"`` returns every row unchanged. ``nulls="error"`` fails the
    job on the first null text, null list, null element or null inner element,
    as a strict keyed-store writer would. The check runs inside the same
    projection as the write, so it costs no extra pass.
    """
    if nulls not in ("keep", "error"):
        raise ValueError("nulls must be 'keep' or 'error'")
    cols = text_columns(df)
    kinds = dict(cols)
    out = []
    for f in df.schema.fields:
        kind = kinds.get(f.name)
        c = F.col(f.name)
        if kind == "text":
            c = c.cast(T.StringType())
        elif kind == "list":
            c = c.cast(STRING_LIST)
        elif kind == "list_of_lists":
            c = c.cast(STRING_LIST_LIST)
        out.append(c.alias(f.name))
    if nulls == "error" and cols:
        faults = violations(df, cols)
        first = faults[0]
        guard = F.when(
            F.size(faults) > 0,
            F.raise_error(
                F.concat(F.lit("null value rejected in column "), first["column"],
                         F.lit(": "), first["reason"])
            ),
        )
        # raise_error has type null; coalescing keeps the first column's value.
        head = out[0]
        out[0] = F.coalesce(guard.cast(df.schema.fields[0].dataType), head).alias(
            df.schema.fields[0].name
        )
    return df.select(*out)
