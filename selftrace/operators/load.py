"""Loading and validation: coercion to declared types, rejects, upserts, reconciliation.

Upserts are set operations, not per-row statements: the winning row per key is a
``max_by`` aggregate, which Spark computes partially on the map side, so a hot key
does not pile up in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selftrace.specs import ColumnRule, TableSpec


def _decimal_bound(rule: ColumnRule) -> float:
    return float(10 ** (rule.precision - rule.scale)) - float(10 ** -rule.scale)


def _number(c: Column) -> Column:
    """The column as a double; NaN is no number and becomes NULL."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def conform_column(c: Column, rule: ColumnRule) -> Column:
    """Coerce a column as a non-strict warehouse does: round to scale, clamp, truncate text."""
    if rule.kind == "decimal":
        bound = _decimal_bound(rule)
        rounded = F.round(_number(c), rule.scale)
        clamped = F.when(rounded.isNotNull(), F.least(F.greatest(rounded, F.lit(-bound)), F.lit(bound)))
        return F.round(clamped, rule.scale).cast(f"decimal({rule.precision},{rule.scale})")
    if rule.kind == "unsigned":
        rounded = F.round(_number(c), 0)
        top = float(rule.max_value if rule.max_value is not None else 2 ** 31 - 1)
        clamped = F.when(rounded.isNotNull(), F.least(F.greatest(rounded, F.lit(0.0)), F.lit(top)))
        return clamped.cast("int")
    if rule.kind == "text":
        text = c.cast("string")
        return F.substring(text, 1, rule.length) if rule.length else text
    if rule.kind == "int":
        return c.try_cast("int")
    if rule.kind == "bigint":
        return c.try_cast("long")
    if rule.kind == "double":
        return c.try_cast("double")
    if rule.kind == "date":
        return c.try_cast("date")
    if rule.kind == "timestamp":
        return c.try_cast("timestamp")
    raise ValueError(f"unknown column kind {rule.kind!r}")


def fits_column(c: Column, rule: ColumnRule) -> Column:
    """True when a value needs no clamping, truncation or failed cast to fit its column."""
    if rule.kind == "decimal":
        rounded = F.round(_number(c), rule.scale)
        return rounded.isNull() | (F.abs(rounded) <= F.lit(_decimal_bound(rule)))
    if rule.kind == "unsigned":
        rounded = F.round(_number(c), 0)
        top = float(rule.max_value if rule.max_value is not None else 2 ** 31 - 1)
        return rounded.isNull() | ((rounded >= 0) & (rounded <= F.lit(top)))
    if rule.kind == "text" and rule.length:
        return c.isNull() | (F.length(c.cast("string")) <= rule.length)
    return c.isNull() | conform_column(c, rule).isNotNull()


def conform_to_schema(df: DataFrame, spec: TableSpec, mode: str = "coerce") -> DataFrame:
    """Pick the declared columns of ``spec`` and coerce each to its declared type.

    ``coerce`` rounds, clamps and truncates as a non-strict warehouse does.
    ``reject`` coerces the same way but adds ``out_of_range``: the names of the
    columns whose value did not fit, so such rows can be quarantined instead.
    """
    conformed = [conform_column(F.col(r.name), r).alias(r.name) for r in spec.columns]
    if mode == "coerce":
        return df.select(*conformed)
    if mode != "reject":
        raise ValueError(f"unknown mode {mode!r}")
    misfits = F.filter(F.array(*[F.when(~fits_column(F.col(r.name), r), F.lit(r.name)) for r in spec.columns]),
                       lambda x: x.isNotNull())
    return df.select(*conformed, misfits.alias("out_of_range"))


def split_rejects(df: DataFrame, not_null: list[str], failed_col: str = "failed") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rejected rows carry the names of their NULL required columns, in order."""
    failed = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in not_null]), lambda x: x.isNotNull())
    tagged = df.withColumn(failed_col, failed)
    accepted = tagged.where(F.size(failed_col) == 0).drop(failed_col)
    rejected = tagged.where(F.size(failed_col) > 0)
    return accepted, rejected


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """(accepted, orphans): children with and without a parent row."""
    parent_keys = parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull())
    return child.join(parent_keys, key, "left_semi"), child.join(parent_keys, key, "left_anti")


def load_order(specs: dict[str, TableSpec]) -> list[str]:
    """Table names, every parent before its children and otherwise as given."""
    order: list[str] = []
    while len(order) < len(specs):
        ready = [n for n, s in specs.items() if n not in order and (s.parent is None or s.parent[0] not in specs or s.parent[0] in order)]
        if not ready:
            raise ValueError(f"foreign keys form a circle among {sorted(set(specs) - set(order))}")
        order += ready
    return order


def check_rows(rows: DataFrame, spec: TableSpec, parent: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``broken`` (the rules of ``spec`` that a row breaks) and ``clamped`` (numbers out of range).

    A row without a match in ``parent`` breaks the foreign key, if it breaks no other rule.
    """
    failed = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in spec.not_null]))
    numbers = [c for c in spec.columns if c.kind in ("decimal", "unsigned")]
    clamped = reduce(lambda a, b: a + b, [F.when(fits_column(F.col(c.name), c), 0).otherwise(1) for c in numbers], F.lit(0))
    checked = rows.withColumns({"broken": failed, "clamped": clamped})
    if spec.parent is None or parent is None:
        return checked
    name, keys = spec.parent
    known = parent.select(*keys).distinct().withColumn("_known", F.lit(True))
    orphan = (F.size("broken") == 0) & F.col("_known").isNull()
    return (checked.join(known, list(keys), "left")
            .withColumn("broken", F.when(orphan, F.array(F.lit(f"no row in {name}"))).otherwise(F.col("broken")))
            .select(*checked.columns))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the largest ``order`` per key (a partial-aggregating ``max_by``)."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in others])
    rank = F.struct(*[F.col(c) for c in order]) if order else F.lit(0)
    best = df.groupBy(*keys).agg(F.max_by(row, rank).alias("_row"))
    return best.select(*keys, *[F.col("_row").getField(c).alias(c) for c in others]).select(*df.columns)


def upsert(target: DataFrame | None, batch: DataFrame, keys: list[str], order: list[str] | None = None,
           batch_unique: bool = False) -> DataFrame:
    """Insert new keys, overwrite every column of existing ones (NULLs included); delete nothing.

    With ``order`` (columns stored in the table, such as an export id) the larger
    order wins, so reapplying an old batch changes nothing; equal order lets the batch
    win.  Without it the batch always wins.  Within the batch the largest order wins.
    When the batch is known to hold one row per key and there is no order, the
    table's other keys are kept with an anti-join and the batch is appended.
    """
    order = list(order or [])
    if batch_unique and not order:
        if target is None:
            return batch
        kept = target.join(batch.select(*keys), keys, "left_anti")
        return kept.unionByName(batch.select(*target.columns))
    if target is None:
        return latest_per_key(batch, keys, order)
    combined = target.withColumn("_src", F.lit(0)).unionByName(batch.withColumn("_src", F.lit(1)))
    return latest_per_key(combined, keys, [*order, "_src"]).drop("_src")


def upsert_stats(target: DataFrame | None, batch_winners: DataFrame, keys: list[str], compare: list[str],
                 group_cols: list[str] | None = None) -> DataFrame:
    """Count added, updated and unchanged keys of a batch against the table before it."""
    group_cols = group_cols or []
    if target is None:
        return batch_winners.groupBy(*group_cols).agg(
            F.count(F.lit(1)).alias("added"), F.lit(0).cast("long").alias("updated"),
            F.lit(0).cast("long").alias("unchanged"))
    before = target.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in compare], F.lit(True).alias("_seen"))
    joined = batch_winners.join(before, keys, "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in compare], F.lit(True))
    return joined.groupBy(*group_cols).agg(
        F.count_if(F.col("_seen").isNull()).alias("added"),
        F.count_if(F.col("_seen").isNotNull() & ~same).alias("updated"),
        F.count_if(F.col("_seen").isNotNull() & same).alias("unchanged"),
    )


def digests(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The keys and a digest of each whole row."""
    return rows.select(*keys, F.xxhash64(*rows.columns).alias("digest"))


def compare_keys(before: DataFrame, after: DataFrame, keys: list[str], per: tuple[str, ...] = ()) -> DataFrame:
    """Keys ``missing`` from ``after``, ``extra`` in it and ``changed``, as counts per value of ``per``.

    Only keys and a digest of each row are moved; NULL keys match each other.
    """
    digested = [df if "digest" in df.columns else digests(df, keys) for df in (before, after)]
    was, now = F.col("side") == 0, F.col("side") == 1
    both = digested[0].withColumn("side", F.lit(0)).unionByName(digested[1].withColumn("side", F.lit(1)))
    per_key = both.groupBy(*{*keys, *per}).agg(
        F.max(F.when(was, F.col("digest"))).alias("was"), F.max(F.when(now, F.col("digest"))).alias("now"))
    return per_key.groupBy(*per).agg(
        F.count_if(F.col("now").isNull()).alias("missing"), F.count_if(F.col("was").isNull()).alias("extra"),
        F.count_if(F.col("was") != F.col("now")).alias("changed"))


def reconcile_counts(name: str, staged: DataFrame, loaded: DataFrame, keys: list[str]) -> DataFrame:
    """One report row: row counts, keys missing from the load, extra keys, changed keys.

    Both sides are reduced to one row per key (with its row count) and joined once;
    a single aggregate then yields every figure.
    """
    shared = [c for c in staged.columns if c in loaded.columns and c not in keys]

    def per_key(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"_n{tag}"),
                                     *[F.any_value(F.col(c)).alias(f"_{tag}_{c}") for c in shared])

    same = reduce(lambda a, b: a & b, [F.col(f"_s_{c}").eqNullSafe(F.col(f"_l_{c}")) for c in shared], F.lit(True))
    both = per_key(staged, "s").join(per_key(loaded, "l"), keys, "full")
    in_s, in_l = F.col("_ns").isNotNull(), F.col("_nl").isNotNull()
    return both.agg(
        F.coalesce(F.sum("_ns"), F.lit(0)).cast("long").alias("staged_rows"),
        F.coalesce(F.sum("_nl"), F.lit(0)).cast("long").alias("loaded_rows"),
        F.count_if(in_s & ~in_l).alias("missing"),
        F.count_if(in_l & ~in_s).alias("extra"),
        F.count_if(in_s & in_l & ~same).alias("changed"),
    ).select(F.lit(name).alias("table_name"), "staged_rows", "loaded_rows", "missing", "extra", "changed")


def reconcile_values(expected: DataFrame, actual: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Field-by-field differences on matching keys: (keys..., field, expected, actual) as text.

    NULL equals NULL; values are compared with their types, not as text.
    """
    e = expected.select(*keys, *[F.col(c).alias(f"_e_{c}") for c in fields])
    a = actual.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in fields])
    joined = e.join(a, keys, "inner")
    diffs = F.array(*[
        F.when(~F.col(f"_e_{c}").eqNullSafe(F.col(f"_a_{c}")),
               F.struct(F.lit(c).alias("field"), F.col(f"_e_{c}").cast("string").alias("expected"),
                        F.col(f"_a_{c}").cast("string").alias("actual")))
        for c in fields
    ])
    return joined.select(*keys, F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("d")).select(
        *keys, "d.field", "d.expected", "d.actual")
