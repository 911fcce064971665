"""Projections, filters and reshaping: plain DataFrame-to-DataFrame steps.

Each operator is usable with ``df.transform``; none collects data to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from selftrace.functions.text import clean_column_name


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of the non-struct fields of ``schema``; arrays and maps count as leaves."""
    paths: list[tuple[str, ...]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType):
            paths.extend(leaf_paths(field.dataType, path))
        else:
            paths.append(path)
    return paths


def _path_col(path: tuple[str, ...]) -> Column:
    column = F.col(f"`{path[0]}`")
    for part in path[1:]:
        column = column.getField(part)
    return column


def standardise_columns(df: DataFrame) -> DataFrame:
    """Clean top-level column names to snake case; two names cleaning alike is an error."""
    names = [clean_column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, clean in zip(df.columns, names):
        if clean in seen:
            raise ValueError(f"columns {seen[clean]!r} and {raw!r} both clean to {clean!r}")
        seen[clean] = raw
    return df.toDF(*names)


def column_name_mapping(df: DataFrame) -> list[tuple[str, str]]:
    """(raw, clean) for each top-level column, checking for collisions."""
    standardise_columns(df.limit(0))
    return [(c, clean_column_name(c)) for c in df.columns]


def non_null_count(df: DataFrame, columns: Iterable[str] | None = None, leaves: bool = False) -> Column:
    """Number of non-NULL cells per row, over top-level columns or over every struct leaf."""
    if leaves:
        paths = leaf_paths(df.schema)
        if columns is not None:
            wanted = set(columns)
            paths = [p for p in paths if p[0] in wanted]
        cells = [_path_col(p) for p in paths]
    else:
        cells = [F.col(f"`{c}`") for c in (columns if columns is not None else df.columns)]
    return sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cells), F.lit(0))


def drop_sparse_rows(df: DataFrame, min_non_null: int, columns: Iterable[str] | None = None,
                     leaves: bool = False) -> DataFrame:
    """Keep rows with at least ``min_non_null`` non-NULL cells (empty strings count as filled)."""
    return df.where(non_null_count(df, columns, leaves) >= min_non_null)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any column."""
    condition = F.lit(True)
    for c in df.columns:
        condition = condition & F.col(f"`{c}`").isNotNull()
    return df.where(condition)


def flatten_structs(df: DataFrame, sep: str = "_", clean: bool = True) -> DataFrame:
    """Nested struct fields become top-level columns named by their path; arrays stay whole."""
    name = clean_column_name if clean else (lambda s: s)
    columns = [_path_col(p).alias(sep.join(name(part) for part in p)) for p in leaf_paths(df.schema)]
    flat = df.select(*columns)
    if len(set(flat.columns)) != len(flat.columns):
        raise ValueError("flattened column names collide")
    return flat


def project_mapping(df: DataFrame, mapping: dict[str, str | Column], constants: dict | None = None,
                    order: list[str] | None = None) -> DataFrame:
    """Rename or compute columns by ``mapping`` (target to source), add constants, fix order."""
    exprs = {target: (F.col(src) if isinstance(src, str) else src).alias(target) for target, src in mapping.items()}
    for target, value in (constants or {}).items():
        exprs[target] = (value if isinstance(value, Column) else F.lit(value)).alias(target)
    names = order or list(exprs)
    return df.select(*[exprs[n] for n in names])


def filter_types(df: DataFrame, col: str, allowed: Iterable[str]) -> DataFrame:
    """Keep rows whose ``col`` is one of ``allowed``; pushed down to the scan when possible."""
    return df.where(F.col(col).isin(list(allowed)))


def split_vertical(df: DataFrame, column_sets: dict[str, list[str]]) -> dict[str, DataFrame]:
    """Split a wide table into tables sharing a key; each set lists its columns, key included."""
    return {name: df.select(*cols) for name, cols in column_sets.items()}


def explode_delimited(df: DataFrame, col: str, sep: str, out_col: str | None = None,
                      pos_col: str = "piece_pos") -> DataFrame:
    """One row per piece of ``col`` split on the literal ``sep``; NULL or empty gives no rows."""
    out_col = out_col or col
    pieces = F.when(F.col(col).isNotNull() & (F.col(col) != ""), F.split(F.col(col), re.escape(sep)))
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.posexplode(pieces).alias(pos_col, out_col))


def union_evolving(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; a column missing from a frame is NULL there."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
