"""Erasure of a person from stored files, whatever job wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.session import materialize
from selftrace.sources.files import CSV_OPTIONS, write_table
from selftrace.sources.store import list_children


def stored_folders(spark: SparkSession, root: str) -> list[str]:
    """All folders under ``root`` that hold Parquet or CSV files, such as table versions, buckets and snapshots."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    found, listed = set(), files.listFiles(path, True)
    while listed.hasNext():
        file = listed.next().getPath()
        if file.getName().startswith(("_", ".")):
            continue
        if not file.getName().endswith((".parquet", ".csv")):
            raise ValueError(f"cannot search {file} for a person")
        found.add(file.getParent().toString())
    return sorted(found)


def _format(spark: SparkSession, folder: str) -> str:
    return "csv" if any(name.endswith(".csv") for name in list_children(spark, folder)) else "parquet"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of one folder alone; those of CSV files as text."""
    return spark.read.options(**CSV_OPTIONS).csv(folder) if _format(spark, folder) == "csv" else spark.read.parquet(folder)


def of_person(rows: DataFrame, person_id: int, workout_ids: DataFrame) -> DataFrame:
    """``rows`` with ``_gone``: true for rows of the person, or of the workouts in ``workout_ids`` (activity_id)."""
    if "person_id" in rows.columns:
        return rows.withColumn("_gone", F.coalesce(F.col("person_id").cast("long") == person_id, F.lit(False)))
    if "activity_id" not in rows.columns:
        return rows.withColumn("_gone", F.lit(False))
    own = workout_ids.select(F.col("activity_id").cast("string").alias("_own")).distinct()
    marked = rows.join(own, F.col("activity_id").cast("string") == F.col("_own"), "left")
    return marked.withColumn("_gone", F.col("_own").isNotNull()).drop("_own")


def erase_rows(spark: SparkSession, folder: str, person_id: int, workout_ids: DataFrame) -> None:
    """Rewrite a folder without the person; one that doesn't hold them is left alone.

    The remaining rows are safe in a checkpoint before the files are replaced.
    """
    rows = read_folder(spark, folder)
    flagged = of_person(rows, person_id, workout_ids)
    if flagged.where("_gone").isEmpty():
        return
    rest = materialize(flagged.where("NOT _gone").select(*rows.columns))
    write_table(rest, folder, _format(spark, folder))
