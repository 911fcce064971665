"""Spending exports applied as they arrive: each micro-batch upserted into the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selftrace.operators.load import latest_per_key
from selftrace.plans import spend as plan
from selftrace.sources.store import VersionedTable
from selftrace.sources.tables import SCHEMAS
from selftrace.streaming.common import MERGE_EVERY, file_stream, merge_batches, read_current, run_batches, write_batch

STORED_COLUMNS = [*plan.LOAD_COLUMNS, "export_id", "row_no"]


def newest(stored: DataFrame) -> DataFrame:
    """Each transaction as its latest export has it."""
    return latest_per_key(stored, ["transaction_id"], ["export_id", "row_no", "batch"])


def batch_handler(target: str, quarantine: VersionedTable, merge_every: int = MERGE_EVERY):
    """Upsert one batch of export rows; its rejected rows go to the quarantine.

    The quarantine has one version per batch; ``read_all()`` gives the rejects of all batches.

    The batch's transactions are appended with their export id and row number, by which
    readers choose, so a replayed batch changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = plan.clean_rows(batch)
        quarantine.write(plan.rejects(cleaned), version=batch_id + 1)
        write_batch(plan.load_winners(cleaned).select(*STORED_COLUMNS), target, batch_id)
        merge_batches(quarantine.spark, target, batch_id, newest, merge_every)

    return handle


def stream_upsert(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                  merge_every: int = MERGE_EVERY) -> DataFrame:
    """Run the stream over everything available, then return the transaction table.

    Rows keep their export id and row number, so an export applied again, or an
    older one applied after a newer, changes nothing.
    """
    target = f"{root}/spend"
    quarantine = VersionedTable(spark, f"{root}/spend_rejects")
    stream = file_stream(spark, source, SCHEMAS["spending"], max_files_per_trigger)
    run_batches(stream, batch_handler(target, quarantine, merge_every), f"{root}/_checkpoint").awaitTermination()
    return newest(read_current(spark, target)).select(*plan.LOAD_COLUMNS)
