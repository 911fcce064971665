"""Spending jobs against the reference SQL."""

import pytest

from selftrace.jobs import spend
from selftrace.jobs.common import read
from selftrace.plans import spend_sql
from tests.oracle import assert_same_rows

CASES = [
    ("clean", "SPEND_CLEAN_SQL"),
    ("complete_rows", "SPEND_COMPLETE_ROWS_SQL"),
    ("rejects", "SPEND_REJECTS_SQL"),
    ("load", "SPEND_LOAD_SQL"),
    ("upsert_stats", "SPEND_UPSERT_STATS_SQL"),
    ("monthly_by_category", "SPEND_MONTHLY_BY_CATEGORY_SQL"),
    ("export_reconcile", "SPEND_EXPORT_RECONCILE_SQL"),
    ("vanished_transactions", "SPEND_VANISHED_TRANSACTIONS_SQL"),
    ("transaction_history", "SPEND_TRANSACTION_HISTORY_SQL"),
    ("recurring", "SPEND_RECURRING_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_spend_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(spend, job)(spark, data_dir), getattr(spend_sql, sql), data_dir, tie_scale=None)


def test_spend_load_is_idempotent(spark, sf_small):
    first = sorted(spend.load(spark, sf_small).collect())
    second = sorted(spend.load(spark, sf_small).collect())
    assert first == second


def test_spend_profile_counts_every_column(spark, sf_small):
    report = {r.column_name: r for r in spend.profile(spark, sf_small).collect()}
    assert len(report) == 11
    rows = {r.rows for r in report.values()}
    assert len(rows) == 1
    assert all(r.non_null <= r.rows for r in report.values())


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_history_gives_the_books_as_of_every_export(spark, request, which):
    data_dir = request.getfixturevalue(which)
    from selftrace.plans.spend import COMPARED, clean_rows
    rows = read(spark, data_dir, "spending")
    books, exports = {}, {(r.person_id, r.export_id) for r in rows.select("person_id", "export_id").distinct().collect()}
    for r in sorted(clean_rows(rows).where("transaction_id IS NOT NULL").collect(), key=lambda r: r.row_no):
        books[r.person_id, r.export_id, r.transaction_id] = tuple(r[c] for c in COMPARED)
    versions = spend.transaction_history(spark, data_dir).collect()
    told = {}
    for person, export in exports:
        for v in versions:
            if v.person_id == person and v.from_export <= export and (v.to_export is None or v.to_export > export):
                assert (person, export, v.transaction_id) not in told
                told[person, export, v.transaction_id] = tuple(v[c] for c in COMPARED)
    assert told == books
