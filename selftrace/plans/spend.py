"""Spending plan: workbook rows to typed transactions, loaded by ordered upsert.

Each export holds the whole history up to its date, so a transaction reappears in
every later export, sometimes edited.  Applying exports in order and overwriting by
key equals taking, per transaction, the row of the latest export that carries it
(largest row number within that export).  That is one partial-aggregating
``max_by`` per key instead of one pass per export.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from selftrace.functions.text import strip_whitespace
from selftrace.functions.time import normalise_date
from selftrace.operators.cleaning import drop_incomplete_rows, drop_sparse_rows, standardise_columns
from selftrace.operators.load import latest_per_key, split_rejects
from selftrace.operators.rollup import profile_columns
from selftrace.specs import SPEND_SPEC

SOURCE_COLUMNS = ["TransactionID", "CategoryA", "CategoryB", "Outlet", "Description", "Amount", "Date", "Period"]
CLEAN_COLUMNS = ["person_id", "export_id", "row_no", "transaction_id", "category_a", "category_b", "outlet",
                 "description", "amount", "date", "period"]
LOAD_COLUMNS = ["transaction_id", "person_id", "category_a", "category_b", "outlet", "description", "amount",
                "date", "period"]
COMPARED = ["category_a", "category_b", "outlet", "description", "amount", "date", "period"]
DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy")

# The sheet of a spending workbook and its columns; dates are cells of any kind.
SHEET = "Spending Data"
WORKBOOK_SCHEMA = ("TransactionID BIGINT, CategoryA STRING, CategoryB STRING, Outlet STRING, Description STRING, "
                   "Amount DOUBLE, Date STRING, Period STRING")


def workbook_rows(scanned: DataFrame) -> DataFrame:
    """Rows of scanned workbooks with the person and export that the file's name gives."""
    named = lambda group: F.regexp_extract("path", r"-(\d+)-(\d+)\.xls[xm]$", group).cast("long")
    return scanned.select(named(1).alias("person_id"), named(2).alias("export_id"), "row_no", *SOURCE_COLUMNS)


def clean_rows(rows: DataFrame, min_non_null: int = 3) -> DataFrame:
    """Drop sparse rows, clean column names, type the date."""
    kept = drop_sparse_rows(rows, min_non_null, columns=SOURCE_COLUMNS)
    named = standardise_columns(kept.select("person_id", "export_id", "row_no", *SOURCE_COLUMNS))
    return named.withColumn("date", normalise_date("date", DATE_FORMATS)).select(*CLEAN_COLUMNS)


def complete_rows(clean: DataFrame) -> DataFrame:
    return drop_incomplete_rows(clean)


def rejects(clean: DataFrame) -> DataFrame:
    """Rows breaking a NOT NULL rule, with the names of the NULL columns in order."""
    _, rejected = split_rejects(clean, SPEND_SPEC.not_null)
    return rejected.select("export_id", "row_no", "failed")


def accepted_rows(clean: DataFrame) -> DataFrame:
    accepted, _ = split_rejects(clean, SPEND_SPEC.not_null)
    return accepted


def load_winners(clean: DataFrame) -> DataFrame:
    """Per transaction, the accepted row of the latest export (largest row number within it)."""
    return latest_per_key(accepted_rows(clean), ["transaction_id"], ["export_id", "row_no"])


def export_winners(rows: DataFrame) -> DataFrame:
    """Per export and transaction, the row with the largest row number."""
    return latest_per_key(rows, ["export_id", "transaction_id"], ["row_no"])


def upsert_counts(clean: DataFrame) -> DataFrame:
    """Per export: transactions it added, changed, and left unchanged, applying exports in order."""
    winners = export_winners(accepted_rows(clean))
    stored = ["person_id", *COMPARED]
    history = Window.partitionBy("transaction_id").orderBy("export_id")
    previous = F.lag(F.struct(*[F.col(c) for c in stored])).over(history)
    with_prev = winners.withColumn("_prev", previous)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_prev").getField(c)) for c in stored])
    return with_prev.groupBy("export_id").agg(
        F.count_if(F.col("_prev").isNull()).alias("added"),
        F.count_if(F.col("_prev").isNotNull() & ~same).alias("updated"),
        F.count_if(F.col("_prev").isNotNull() & same).alias("unchanged"),
    )


def export_sequence(clean: DataFrame) -> DataFrame:
    """Each export with the previous and next export of the same person."""
    exports = clean.select("person_id", "export_id").distinct()
    order = Window.partitionBy("person_id").orderBy("export_id")
    return exports.select("person_id", "export_id", F.lag("export_id").over(order).alias("prev_export"),
                          F.lead("export_id").over(order).alias("next_export"))


def export_reconcile(clean: DataFrame) -> DataFrame:
    """Compare each export with the person's previous one, key by key and field by field."""
    keyed = export_winners(clean.where(F.col("transaction_id").isNotNull()))
    sequence = export_sequence(clean)
    current = (keyed.join(sequence.where(F.col("prev_export").isNotNull()).select("export_id"), "export_id")
               .select("export_id", "transaction_id", *[F.col(c).alias(f"_a_{c}") for c in COMPARED],
                       F.lit(True).alias("_in_a")))
    earlier = (keyed.join(sequence.where(F.col("next_export").isNotNull()).select("export_id", "next_export"),
                          "export_id")
               .select(F.col("next_export").alias("export_id"), "transaction_id",
                       *[F.col(c).alias(f"_e_{c}") for c in COMPARED], F.lit(True).alias("_in_e")))
    both = current.join(earlier, ["export_id", "transaction_id"], "full")
    changes = F.filter(F.array(*[
        F.when(~F.col(f"_a_{c}").eqNullSafe(F.col(f"_e_{c}")),
               F.struct(F.lit("changed").alias("status"), F.lit(c).alias("field"),
                        F.col(f"_e_{c}").cast("string").alias("expected"),
                        F.col(f"_a_{c}").cast("string").alias("actual")))
        for c in COMPARED
    ]), lambda x: x.isNotNull())
    null_text = F.lit(None).cast("string")
    entries = (F.when(F.col("_in_a").isNull(),
                      F.array(F.struct(F.lit("missing").alias("status"), null_text.alias("field"),
                                       null_text.alias("expected"), null_text.alias("actual"))))
               .when(F.col("_in_e").isNull(),
                     F.array(F.struct(F.lit("extra").alias("status"), null_text.alias("field"),
                                      null_text.alias("expected"), null_text.alias("actual"))))
               .otherwise(changes))
    return both.select("export_id", "transaction_id", F.explode(entries).alias("r")).select(
        "export_id", "transaction_id", "r.status", "r.field", "r.expected", "r.actual")


def last_export_staged(clean: DataFrame) -> DataFrame:
    """Rows of each person's last export with a key, largest row number per key."""
    keyed = clean.where(F.col("transaction_id").isNotNull())
    last = keyed.groupBy("person_id").agg(F.max("export_id").alias("export_id"))
    return export_winners(keyed.join(last, ["person_id", "export_id"], "left_semi"))


def monthly_by_category(loaded: DataFrame) -> DataFrame:
    """Monthly totals per person and top category (trimmed, lower-cased)."""
    return (loaded.select("person_id", F.trunc("date", "month").alias("month"),
                          F.lower(strip_whitespace("category_a")).alias("category"), "amount")
            .groupBy("person_id", "month", "category")
            .agg(F.round(F.sum("amount"), 2).alias("total"), F.count(F.lit(1)).alias("n")))


def profile(clean: DataFrame) -> DataFrame:
    return profile_columns(clean, "transaction_id")


__all__ = ["accepted_rows", "clean_rows", "complete_rows", "export_reconcile", "last_export_staged",
           "load_winners", "monthly_by_category", "profile", "rejects", "upsert_counts"]


def vanished_transactions(clean: DataFrame) -> DataFrame:
    """Transactions absent from every export of their person after the last one that carries them.

    Exports hold the whole history up to their date, so a transaction missing from all
    later exports was deleted or re-keyed at the source.  One aggregate per
    transaction and one per person, joined on the person.
    """
    keyed = clean.where(F.col("transaction_id").isNotNull())
    seen = keyed.groupBy("person_id", "transaction_id").agg(F.max("export_id").alias("last_seen_export"))
    latest = clean.groupBy("person_id").agg(F.max("export_id").alias("last_export"))
    return (seen.join(latest, "person_id")
            .where(F.col("last_seen_export") < F.col("last_export"))
            .select("person_id", "transaction_id", "last_seen_export", "last_export"))


def transaction_history(rows: DataFrame) -> DataFrame:
    """Versions of every transaction: the exports from which on, and up to which, it read the same.

    ``from_export`` is the first export of a version, ``to_export`` the person's first export
    without it, NULL for the current one.  So the books as of an export are the versions that
    began by then and had not ended; a transaction that vanishes and returns has a gap.
    Exports are numbered per person on their few distinct ids; versions are found within
    one transaction at a time.
    """
    exports = rows.select("person_id", "export_id").distinct()
    order = Window.partitionBy("person_id").orderBy("export_id")
    exports = exports.select("person_id", "export_id", F.row_number().over(order).alias("number"),
                             F.lead("export_id").over(order).alias("following"))
    keyed = latest_per_key(clean_rows(rows).where("transaction_id IS NOT NULL"), ["person_id", "export_id", "transaction_id"], ["row_no"])
    content = F.struct(*[F.col(c) for c in COMPARED])
    states = keyed.join(exports, ["person_id", "export_id"]).select("person_id", "transaction_id", "export_id", "number", "following",
                                                                  content.alias("content"))
    history = Window.partitionBy("person_id", "transaction_id").orderBy("number")
    same = reduce(lambda a, b: a & b, [F.col(f"content.{c}").eqNullSafe(F.lag(f"content.{c}").over(history)) for c in COMPARED])
    goes_on = same & (F.lag("number").over(history) == F.col("number") - 1)
    begun = states.withColumn("begins", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    versions = begun.withColumn("version", F.sum("begins").over(history)).groupBy("person_id", "transaction_id", "version").agg(
        F.min("export_id").alias("from_export"), F.max_by("following", "number").alias("to_export"), F.min_by("content", "number").alias("content"))
    return versions.select("person_id", "transaction_id", "from_export", "to_export", "content.*")


def recurring_payments(loaded: DataFrame, min_months: int = 3) -> DataFrame:
    """Outlets that a person pays in at least ``min_months`` months running, with cost and whether it goes on.

    Payments are summed per month before anything else, so only a row per person, outlet and
    month is compared with its neighbours.  A series is ``active`` if it reaches the person's
    latest month with any payment, or the month before.
    """
    paid = loaded.where((F.col("amount") > 0) & (F.col("amount") < float("inf")))
    number = F.year("date") * 12 + F.month("date")
    monthly = paid.groupBy("person_id", F.lower(strip_whitespace("outlet")).alias("outlet"), number.alias("month")).agg(
        F.count("*").alias("payments"), F.sum("amount").alias("spent"))
    run = F.col("month") - F.row_number().over(Window.partitionBy("person_id", "outlet").orderBy("month"))
    series = monthly.withColumn("run", run).groupBy("person_id", "outlet", "run").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.count("*").cast("int").alias("months"),
        F.sum("payments").alias("payments"), F.sum("spent").alias("total"),
        F.min("spent").alias("lowest_month"), F.max("spent").alias("highest_month")).where(F.col("months") >= min_months)
    latest = monthly.groupBy("person_id").agg(F.max("month").alias("latest"))
    first_day = lambda c: F.make_date(F.floor((F.col(c) - 1) / 12).cast("int"), (F.col(c) - 1) % 12 + 1, F.lit(1))
    return series.join(latest, "person_id").select(
        "person_id", "outlet", first_day("first").alias("first_month"), first_day("last").alias("last_month"), "months",
        "payments", "total", "lowest_month", "highest_month", (F.col("last") >= F.col("latest") - 1).alias("active"))
