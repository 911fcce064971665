"""Spending jobs over the ``spending`` table (rows of successive workbook exports)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.jobs.common import materialize, publish, read, table, upsert_table
from selftrace.plans import spend as plan
from selftrace.sources.workbook import scan_workbooks

log = logging.getLogger(__name__)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions with snake-case columns, written as the clean table."""
    rows = plan.clean_rows(read(spark, data_dir, "spending"))
    return publish(spark, data_dir, "spend_clean", rows)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.clean_rows(read(spark, data_dir, "spending"))


def rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending rows that break a NOT NULL rule, with the rules they break."""
    return plan.rejects(_clean(spark, data_dir))


def load_rows(spark: SparkSession, rows: DataFrame, data_dir: str, name: str = "spend") -> DataFrame:
    """Upsert all exports in order into the transaction table; rejected rows are quarantined.

    Returns what these exports say.  The stored table keeps each row's export id and row
    number, so applying the same exports again, or an older one, changes nothing.
    """
    cleaned = materialize(plan.clean_rows(rows))
    table(spark, data_dir, f"{name}_rejects").write(plan.rejects(cleaned))
    winners = plan.load_winners(cleaned).select(*plan.LOAD_COLUMNS, "export_id", "row_no")
    return upsert_table(spark, data_dir, name, winners, ["transaction_id"], ["export_id", "row_no"]).select(*plan.LOAD_COLUMNS)


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction table from the landed rows of all exports."""
    return load_rows(spark, read(spark, data_dir, "spending"), data_dir)


def load_workbooks(spark: SparkSession, folder: str, data_dir: str) -> DataFrame:
    """The transaction table from workbooks named ``...-<person>-<export>.xlsx``, sheet 'Spending Data'."""
    return load_rows(spark, plan.workbook_rows(scan_workbooks(spark, folder, plan.SHEET, plan.WORKBOOK_SCHEMA)), data_dir, "spend_workbooks")


def upsert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: transactions added, changed and left unchanged when exports apply in order."""
    return plan.upsert_counts(_clean(spark, data_dir))


def export_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export against the person's previous one: missing, extra and changed fields per key."""
    return plan.export_reconcile(_clean(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean spending rows with every column filled."""
    return plan.complete_rows(_clean(spark, data_dir))


def monthly_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per person and top category from the loaded transactions."""
    return plan.monthly_by_category(load(spark, data_dir))


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the clean rows; logs a warning when any key is NULL."""
    report = materialize(plan.profile(_clean(spark, data_dir)))
    null_keys = report.agg(F.max("null_keys")).first()[0]
    if null_keys:
        log.warning("spend_clean has %d rows with a NULL transaction_id", null_keys)
    return report


def vanished_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions missing from every later export of their person."""
    return plan.vanished_transactions(_clean(spark, data_dir))


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every transaction across the exports, to read the books as of any export."""
    return plan.transaction_history(read(spark, data_dir, "spending"))


def recurring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills and memberships: payments that return every month."""
    return plan.recurring_payments(load(spark, data_dir))
