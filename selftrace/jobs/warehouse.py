"""Jobs over all output tables together: the recurring refresh, the typed load, and erasure of a person."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.jobs import workouts
from selftrace.jobs.common import materialize, read, run_concurrently
from selftrace.operators.load import check_rows, compare_keys, conform_to_schema, load_order, split_rejects
from selftrace.plans import warehouse as plan
from selftrace.plans.quality import sampled_mismatches
from selftrace.plans.spend import clean_rows
from selftrace.session import run_dir, warehouse_dir
from selftrace.sources.erasure import erase_rows, of_person, read_folder, stored_folders
from selftrace.sources.keyed import Changes, KeyedTable
from selftrace.specs import SPEND_SPEC, WAREHOUSE


def keyed_table(spark: SparkSession, root: str, name: str) -> KeyedTable:
    """The lasting output table ``name`` of the warehouse folder ``root``."""
    return KeyedTable(spark, f"{root}/{name}", list(WAREHOUSE[name].key))


def _in_load_order(load, names: list[str]) -> dict:
    """Run ``load(name)`` for every table; all parents are done before the first child starts."""
    parents = [n for n in names if WAREHOUSE[n].parent is None]
    done = run_concurrently({n: lambda n=n: load(n) for n in parents})
    return done | run_concurrently({n: lambda n=n: load(n) for n in names if n not in parents})


def refresh(spark: SparkSession, reader: plan.Reader, root: str) -> dict[str, Changes]:
    """Bring the output tables in ``root`` to what the sources yield now; says what changed.

    The tables may come from an earlier application.  Keys that the sources no longer yield
    go, and a repeated refresh writes nothing.
    """
    tables = plan.output_tables(reader)
    return _in_load_order(lambda n: keyed_table(spark, root, n).replace(tables[n]), load_order(WAREHOUSE))


def warehouse_refresh(spark: SparkSession, data_dir: str, until: datetime.date = datetime.date(2023, 1, 1)) -> DataFrame:
    """Fill the tables from what had arrived before ``until``, refresh them from everything, report the difference."""
    root = f"{warehouse_dir(spark, data_dir)}/output"
    whole = lambda name: read(spark, data_dir, name)
    first = refresh(spark, plan.delivered_before(whole, until), root)
    final = refresh(spark, whole, root)
    rows = [(n, first[n].rows, final[n].added, final[n].removed, final[n].rows) for n in WAREHOUSE]
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, added bigint, removed bigint, rows_final bigint")


def load_declared(spark: SparkSession, reader: plan.Reader, root: str) -> dict[str, DataFrame]:
    """Put the output tables through their declared types, NOT NULL rules and foreign keys.

    Writes every table with its declared column types to ``root``, and the rows that break a
    rule, with the rules, to ``<table>_rejects`` beside it.  Returns the staged rows of each
    table with what :func:`check_rows` says of them.
    """
    tables = plan.output_tables(reader)

    def load(name: str) -> DataFrame:
        spec = WAREHOUSE[name]
        parent = spark.read.parquet(f"{root}/{spec.parent[0]}") if spec.parent else None
        checked = materialize(check_rows(tables[name], spec, parent))
        good = F.size("broken") == 0
        conform_to_schema(checked.where(good), spec).write.mode("overwrite").parquet(f"{root}/{name}")
        checked.where(~good).drop("clamped").write.mode("overwrite").parquet(f"{root}/{name}_rejects")
        return checked

    return _in_load_order(load, load_order(WAREHOUSE))


def load_counts(name: str, checked: DataFrame) -> DataFrame:
    """One row: rows staged, rejected, without a parent and loaded, and numbers clamped in loaded rows."""
    good, orphan = F.size("broken") == 0, F.exists("broken", lambda rule: rule.startswith("no row in "))
    return checked.agg(
        F.count("*").alias("staged"), F.count_if(~good & ~orphan).alias("rejected"), F.count_if(orphan).alias("orphans"),
        F.count_if(good).alias("loaded"), F.coalesce(F.sum(F.when(good, F.col("clamped"))), F.lit(0)).alias("clamped"),
    ).select(F.lit(name).alias("table_name"), "*")


def load_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed load of everything in ``data_dir``, and what it rejected or clamped."""
    checked = load_declared(spark, lambda name: read(spark, data_dir, name), run_dir(spark, "declared-tables"))
    return reduce(DataFrame.unionByName, [load_counts(n, checked[n]) for n in WAREHOUSE])


def load_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed load, then every table read back and held against its staged rows.

    Adds to the load's counts the keys that are missing from the table, extra in it or
    changed, and the fields that differ on up to ten sampled keys.
    """
    root = run_dir(spark, "verified-load")
    checked = load_declared(spark, lambda name: read(spark, data_dir, name), root)

    def verify(name: str) -> tuple:
        expected = conform_to_schema(checked[name].where(F.size("broken") == 0), WAREHOUSE[name])
        stored, keys = spark.read.parquet(f"{root}/{name}"), list(WAREHOUSE[name].key)
        counts, keys_differ = load_counts(name, checked[name]).first(), compare_keys(expected, stored, keys).first()
        return (*counts, *keys_differ, sampled_mismatches(expected, stored, keys).count())

    report = run_concurrently({n: lambda n=n: verify(n) for n in WAREHOUSE})
    return spark.createDataFrame(
        list(report.values()),
        "table_name string, staged bigint, rejected bigint, orphans bigint, loaded bigint, clamped bigint, "
        "missing bigint, extra bigint, changed bigint, sampled_mismatches bigint")


def busiest_person(spark: SparkSession, data_dir: str) -> int:
    """The person with the most workout rows, the smallest number on a tie."""
    counts = read(spark, data_dir, "workouts").groupBy("person_id").count()
    return counts.orderBy(F.desc("count"), "person_id").first()["person_id"]


def fill_for_erasure(spark: SparkSession, data_dir: str, root: str) -> None:
    """Fill ``root`` with all that the jobs keep of people: output tables, landed workouts with
    their archive and ledger, and rejected spending rows."""
    refresh(spark, lambda name: read(spark, data_dir, name), f"{root}/output")
    workouts.incremental_ingest(spark, data_dir, f"{root}/ingest")
    _, rejected = split_rejects(clean_rows(read(spark, data_dir, "spending")), SPEND_SPEC.not_null)
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine/spending")


def erase_person(spark: SparkSession, root: str, person_id: int) -> DataFrame:
    """Remove a person from every file under ``root``; reports rows removed and kept per output table.

    Goes through the output tables in ``root/output`` and whatever else lies in ``root``:
    landed data, archives, quarantines, older table versions and the ledger.  Tables without
    a ``person_id`` are searched for the ids of the person's workouts.  Their events, which
    name these ids, go last, so an erasure that was stopped can be run again.  Other rows
    keep all their values.
    """
    tables = {n: keyed_table(spark, f"{root}/output", n).read() for n in WAREHOUSE}
    person = F.col("person_id") == person_id
    landed = [df for folder in stored_folders(spark, f"{root}/ingest/raw") if {"id", "person_id"} <= set((df := read_folder(spark, folder)).columns)]
    known = [tables["workout_events"].where(person).select("activity_id"), *[df.where(person).select(F.col("id").alias("activity_id")) for df in landed]]
    ids = materialize(reduce(DataFrame.unionByName, known).distinct())

    def counts(name: str) -> tuple:
        flagged = of_person(tables[name], person_id, ids)
        return (name, *flagged.agg(F.count_if("_gone"), F.count_if(~F.col("_gone"))).first())

    report = run_concurrently({n: lambda n=n: counts(n) for n in WAREHOUSE})
    folders = stored_folders(spark, root)
    last = [f for f in folders if "/output/workout_events/" in f or "/ingest/raw/" in f]
    for part in ([f for f in folders if f not in last], last):
        run_concurrently({f: lambda f=f: erase_rows(spark, f, person_id, ids) for f in part})
    return spark.createDataFrame(list(report.values()), "table_name string, removed bigint, kept bigint")


def person_erase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the busiest person from tables freshly filled from ``data_dir``, which itself stays as it is."""
    root = run_dir(spark, "erasure")
    fill_for_erasure(spark, data_dir, root)
    return erase_person(spark, root, busiest_person(spark, data_dir))
