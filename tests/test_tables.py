"""Test catalog tables, landing zone storage and the shared checkpoint directory."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from fundlake.plans.lakehouse import upkeep
from fundlake.runtime import (
    CHECKPOINT_SETTING,
    run_concurrently,
    collect_distinct_values,
    materialize,
    removing_steps,
    shared_folder,
)
from fundlake.sources import files
from fundlake.sources.catalog import Namespace
from fundlake.sources.specs import CASH
from fundlake.sources.tables import BY_DAY, COMPACT_FILES, hash_partitioning
from tests.support.compare import assert_matches_definition, sorted_rows
from tests.support.frames import at, make_df, write_landing_file

SCHEMA = "bas_dd string, id string, value int"
KEYS = ["bas_dd", "id"]
FIRST, SECOND = "2026-01-01", "2026-01-02"


@pytest.fixture
def table(namespace):
    return namespace.table("silver", "things", BY_DAY)


def test_partitioning_preserves_arbitrary_date_strings(spark, table):
    days = [None, "", " ", "a/b=c", "2026-1-1", "0000-01-01", "202603", FIRST]
    df = make_df(spark, SCHEMA, [(day, "a", 1) for day in days])
    assert table.append(df).rows == len(days)
    assert sorted_rows(table.read()) == sorted_rows(df)


def test_insert_only_merge_does_not_update_existing_keys(spark, table):
    first_df = make_df(spark, SCHEMA, [(FIRST, "a", 1), (FIRST, "b", 1)])
    second_df = make_df(spark, SCHEMA, [(FIRST, "b", 2), (SECOND, "c", 2)])
    assert [
        table.insert_missing(df, KEYS).rows for df in (first_df, second_df, second_df)
    ] == [2, 1, 0]
    assert sorted_rows(table.read()) == [
        (FIRST, "a", 1),
        (FIRST, "b", 1),
        (SECOND, "c", 2),
    ]


def test_insert_only_merge_does_not_duplicate_rows_in_unregistered_partitions(
    spark, table
):
    df = make_df(spark, SCHEMA, [(FIRST, "a", 1), (SECOND, "b", 1)])
    table.ensure(df)
    df.where("id = 'a'").write.parquet(f"{table.path}/{BY_DAY.column}={FIRST}")
    assert table.insert_missing(df, KEYS).rows == 1
    assert sorted_rows(table.read()) == sorted_rows(df)


def test_upsert_rewrites_only_affected_partitions(spark, table):
    def list_first_day_files():
        return sorted_rows(table.read([FIRST]).select(F.input_file_name()))

    table.append(
        make_df(spark, SCHEMA, [(FIRST, "a", 5), (SECOND, "a", 5), (SECOND, "b", 5)])
    )
    files_before = list_first_day_files()
    batch_df = make_df(
        spark, SCHEMA, [(FIRST, "a", 4), (SECOND, "a", 6), (SECOND, "c", None)]
    )
    table.upsert(table.newer(batch_df, KEYS, ["value"]).drop("stored"), KEYS)
    assert sorted_rows(table.read()) == [
        (FIRST, "a", 5),
        (SECOND, "a", 6),
        (SECOND, "b", 5),
        (SECOND, "c", None),
    ]
    assert list_first_day_files() == files_before


@pytest.mark.parametrize("partitioning", [BY_DAY, hash_partitioning("id", 64)])
def test_deletes_persist_when_table_is_recreated_from_existing_files(
    spark, table, partitioning
):
    table = replace(table, partitioning=partitioning)
    df = make_df(spark, SCHEMA, [(FIRST, "a", 1), (SECOND, "b", 1), (SECOND, "c", 1)])
    table.append(df)
    table.delete(df.where("id != 'c'"), KEYS)
    spark.sql(f"DROP TABLE {table.name}")
    assert table.ensure(df)
    assert sorted_rows(table.read()) == [(SECOND, "c", 1)]


def test_overwrite_replaces_rows_and_schema(spark, table):
    table.append(make_df(spark, SCHEMA, [(FIRST, "a", 1)]))
    result_df = table.overwrite(
        make_df(spark, "bas_dd string, note string", [(SECOND, "new")])
    )
    assert (result_df.columns, sorted_rows(result_df)) == (
        ["bas_dd", "note"],
        [(SECOND, "new")],
    )


def test_failed_write_leaves_table_unchanged(spark, table, zone):
    table.append(make_df(spark, SCHEMA, [(FIRST, "a", 1)]))
    failing_df = spark.range(8).selectExpr(
        f"'{FIRST}' AS bas_dd", "string(id)", "int(1 DIV (id - 7)) AS value"
    )
    write_landing_file(zone, CASH, [("a", FIRST, None, "local", 1)])
    for write in (
        table.append,
        table.replace_partitions,
        table.overwrite,
        partial(zone.overwrite, CASH),
    ):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write(failing_df)
    assert sorted_rows(table.read()) == [(FIRST, "a", 1)]
    assert sorted_rows(zone.read(CASH), "cash_amt") == [(1,)]


@contextmanager
def stopping_after(monkeypatch, moves):
    """Allow `moves` directory moves, raise KeyboardInterrupt on the next, and assert the block is interrupted."""
    original_move = files._move
    remaining_moves = iter(range(moves))

    def move_or_interrupt(*args):
        if next(remaining_moves, None) is None:
            raise KeyboardInterrupt
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "_move", move_or_interrupt)
        yield


@pytest.mark.parametrize(("moves", "value"), [(0, 1), (1, 2), (2, 2)])
def test_overwrite_interrupted_during_swap_leaves_a_complete_version(
    spark, table, zone, monkeypatch, moves, value
):
    old_df, new_df = (
        make_df(spark, CASH.schema, [("a", FIRST, None, "local", amount)])
        for amount in (1, 2)
    )
    for overwrite in (table.overwrite, partial(zone.overwrite, CASH)):
        overwrite(old_df)
        with stopping_after(monkeypatch, moves):
            overwrite(new_df)
    assert sorted_rows(table.read(), "cash_amt") == [(value,)]
    assert sorted_rows(zone.read(CASH), "cash_amt") in ([(1,)], [(value,)])


@pytest.mark.parametrize("moves", [0, 2, 3, 5])
def test_compaction_interrupted_during_swap_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch, moves
):
    for value in range(COMPACT_FILES):
        table.append(
            make_df(spark, SCHEMA, [(FIRST, "a", value), (SECOND, "a", value)])
        )
    rows_before = sorted_rows(table.read())
    with stopping_after(monkeypatch, moves):
        table.compact()
    assert sorted_rows(table.read()) == rows_before
    table.compact()
    assert sorted_rows(table.read()) == rows_before and sorted_rows(
        table.file_sizes(), "files"
    ) == [(1,), (1,)]


def test_compaction_after_weekly_merges_preserves_rows(spark, odd_dir):
    report_df = upkeep.silver_file_compaction(spark, odd_dir, least_files=2)
    assert_matches_definition(
        report_df.select(report_df.columns[:5]), "weekly_merged_days", odd_dir
    )
    rows = report_df.collect()
    assert any(row.rewritten for row in rows)
    assert all(
        row.files_before >= row.merge_cnt and row.rewritten == (row.files_before >= 2)
        for row in rows
    )
    assert {row.files_after for row in rows} == {1}


@pytest.mark.parametrize("gather", [False, True])
def test_retried_tasks_write_each_row_exactly_once(spark, table, gather):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    table = replace(table, partitioning=replace(BY_DAY, gather=gather))
    df = spark.range(90, numPartitions=3).selectExpr(
        f"'{FIRST}' AS bas_dd", "string(id) AS id", "1 AS value"
    )
    assert table.append(df.mapInArrow(fail_on_first_attempt, df.schema)).rows == 90
    assert sorted_rows(table.read()) == sorted_rows(df)


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    table.append(make_df(spark, SCHEMA, [(SECOND, "a", 0)]))
    for value in range(COMPACT_FILES):
        table.append(make_df(spark, SCHEMA, [(FIRST, "a", value // 2)]))
    rows_before = sorted_rows(table.read())
    assert [table.compact(), table.compact()] == [[date.fromisoformat(FIRST)], []]
    assert sorted_rows(table.read()) == rows_before
    assert table.read().select(F.input_file_name()).distinct().count() == 2


def test_missing_catalog_fails_before_any_write(spark, tmp_path):
    with pytest.raises(ValueError, match="nowhere"):
        Namespace(spark, str(tmp_path), catalog="nowhere")
    assert not list(tmp_path.iterdir())


def test_namespace_rejects_sql_injection_in_user_number(spark, tmp_path):
    with pytest.raises(ValueError, match="schema name"):
        Namespace(spark, str(tmp_path), usernumber="0; DROP SCHEMA x")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_landing_formats_are_read_with_declared_schema(zone, file_format):
    zone = replace(zone, file_format=file_format)
    df = make_df(zone.spark, CASH.schema, [("007", FIRST, at(1, 1), "local", 2**40)])
    write_landing_file(zone, CASH, df)
    assert sorted_rows(zone.read(CASH)) == sorted_rows(df)


def test_replace_days_preserves_other_partitions(spark, zone):
    zone.replace_days(
        CASH,
        make_df(
            spark,
            CASH.schema,
            [("a", day, None, "local", 1) for day in (FIRST, SECOND)],
        ),
    )
    zone.replace_days(
        CASH, make_df(spark, CASH.schema, [("b", SECOND, None, "local", 2)])
    )
    assert sorted_rows(zone.read(CASH), "customer_id", "bas_dd") == [
        ("a", FIRST),
        ("b", SECOND),
    ]


def test_previous_snapshot_reads_only_one_partition(spark, zone):
    assert not zone.previous_snapshot(CASH, date(2026, 1, 2)).exists
    zone.append_days(
        CASH,
        make_df(
            spark,
            CASH.schema,
            [("a", day, None, "local", 1) for day in (FIRST, SECOND)] * 9,
        ),
    )
    snapshot_df, exists = zone.previous_snapshot(CASH, date(2026, 1, 2))
    assert exists and sorted_rows(snapshot_df, "bas_dd") == [(FIRST,)] * 9
    assert [f"bas_dd={FIRST}" in path for path in snapshot_df.inputFiles()] == [True]
    snapshot_df, exists = zone.previous_snapshot(CASH, date(2026, 1, 1))
    assert not exists and snapshot_df.count() == 0


def test_control_files_are_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "state" / "1.json")
    files.write_text_atomically(spark, path, "첫째")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, path, "second")
    assert files.read_text(spark, path) == "첫째"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_job_cleans_up_only_its_own_intermediate_results(spark):
    existing_df = materialize(spark.range(3))
    with removing_steps(spark), ThreadPoolExecutor() as pool:
        (job_files,) = run_concurrently(
            spark, lambda df: materialize(df).inputFiles(), [spark.range(3)]
        )
        other_job_df = pool.submit(materialize, spark.range(3)).result()
    assert job_files and not any(files.exists(spark, path) for path in job_files)
    assert existing_df.count() == other_job_df.count() == 3


def test_shared_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert shared_folder(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        shared_folder(make_fake_session("yarn"))


def test_distinct_values_are_collected_only_within_limit(spark):
    df = spark.range(30).selectExpr("id % 3 AS value")
    assert sorted(collect_distinct_values(df, "value", 3)) == [0, 1, 2]
    assert collect_distinct_values(df, "value", 2) is None
