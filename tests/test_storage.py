"""Tests for transactions, upserts, the run log and scratch storage."""

from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, get_executed_plan, values
from tillhouse import Warehouse, open_star
from tillhouse.loads.step import LoadResult, run_step, upsert
from tillhouse.parallel import run_concurrently
from tillhouse.schema import TABLES
from tillhouse.scratch import (
    drop_materialized,
    materialized,
    get_shared_folder,
    materialize_lookups,
)
from tillhouse.session import changed_settings
from tillhouse.sources.journal import aggregate_run_events
from tillhouse.sources.tables import ConcurrentWriteError, TableSet


@pytest.fixture
def tables(spark, tmp_path):
    return TableSet(spark, str(tmp_path))


def test_new_warehouse_has_thirteen_empty_tables_with_expected_schemas(warehouse):
    assert len(TABLES) == 13
    star = warehouse.star()
    for name, table in TABLES.items():
        assert star.table(name).select(table.columns).dtypes == [
            (column.name, column.type.simpleString()) for column in table.fields
        ]
        assert star.table(name).isEmpty()
    with pytest.raises(KeyError, match="no table 'other'"):
        warehouse.table("other")


def test_create_preserves_existing_data(spark, rows, warehouse):
    rows.store(warehouse, dim_store=[{}])
    Warehouse.create(spark, warehouse.root)
    assert open_star(spark, warehouse.root).table("dim_store").count() == 1


def test_transactions_are_atomic(spark, tables):
    with tables.transaction() as transaction:
        transaction.append("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), tables.transaction() as transaction:
        transaction.replace("a", spark.range(5))
        transaction.append("b", spark.range(2))
        assert (transaction.read("a").count(), tables.table("a").count()) == (5, 1)
        raise ZeroDivisionError
    assert values(tables.table("a")) == [0]
    assert "b" not in tables.snapshot().entries


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, tables):
    with tables.transaction() as transaction:
        transaction.append("a", spark.range(1))
    before_df = tables.table("a")
    with tables.transaction() as transaction:
        transaction.replace("a", transaction.read("a").selectExpr("id + 1 AS id"))
    assert (values(before_df), values(tables.table("a"))) == ([0], [1])


def test_failed_append_stays_invisible_after_later_commits(rows, warehouse):
    rows.store(warehouse, fact_sales=[{"total": 1}])
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as transaction:
        transaction.append("fact_sales", rows("fact_sales", {}, {"date_key": 20200101}))
        raise ZeroDivisionError
    assert values(warehouse.table("fact_sales"), "total") == [1]
    for total in (2, 3):
        rows.store(warehouse, fact_sales=[{"total": total}])
    assert sorted(values(warehouse.table("fact_sales"), "total")) == [1, 2, 3]


def test_each_delivery_is_consumed_exactly_once_by_a_logged_run(spark, warehouse):
    def stage_range(*range_args):
        with warehouse.transaction() as transaction:
            transaction.append("staged", spark.range(*range_args))

    def load(transaction):
        return LoadResult.of(
            transaction.append("loaded", transaction.consume("staged"))
        )

    stage_range(2)
    stage_range(0)
    run_step(warehouse, "first", load)
    stage_range(7, 8)
    pending_df = warehouse.snapshot().unconsumed("staged")
    assert values(pending_df) == [7] and len(pending_df.inputFiles()) == 1
    run_step(warehouse, "second", load)
    assert sorted(values(warehouse.table("loaded"))) == [0, 1, 7]
    consumed_df = warehouse.consumption().join(warehouse.table("etl_run_log"), "log_id")
    consumed_df = consumed_df.filter("consumed_at BETWEEN started_at AND ended_at")
    assert row_multiset(consumed_df, "process_name", "through_delivery") == {
        ("first", 2): 1,
        ("second", 3): 1,
    }


def test_concurrent_commits_are_not_lost(spark, tables):
    def commit_claim(name):
        with tables.transaction() as transaction:
            transaction.claim(name)

    job_names = {f"job {number}" for number in range(18)}
    run_concurrently(spark, *(partial(commit_claim, name) for name in job_names))
    assert set(tables.snapshot().applied) == job_names


def test_commits_from_other_applications_are_visible(spark, tables):
    for writer, name in [
        (tables, "own"),
        *((TableSet(spark, tables.root), n) for n in "ab"),
    ]:
        with writer.transaction() as transaction:
            transaction.claim(name)
        if name != "a":
            assert name in tables.snapshot().applied


def test_write_conflict_fails_the_later_commit(spark, tables):
    with pytest.raises(ConcurrentWriteError), tables.transaction() as outer_transaction:
        outer_transaction.append("a", spark.range(5))
        with tables.transaction() as inner_transaction:
            inner_transaction.append("a", spark.range(1))
    assert tables.table("a").count() == 1


def test_append_rejects_incompatible_column_types(rows, warehouse):
    with pytest.raises(
        TypeError, match="store_key is bigint"
    ), warehouse.transaction() as transaction:
        transaction.append("dim_store", rows.plain(store_key=["one"]))


def test_claim_takes_effect_only_after_commit(tables):
    with pytest.raises(ZeroDivisionError), tables.transaction() as transaction:
        assert transaction.claim("job", 3)
        raise ZeroDivisionError
    for sequence, granted in [(3, True), (3, False), (2, False), (4, True)]:
        with tables.transaction() as transaction:
            assert transaction.claim("job", sequence) is granted


def test_upsert_rewrites_only_affected_partitions(rows, tables):
    def merge_deleting_zeros(target_df, changes_df):
        return target_df.join(changes_df, "key", "left_anti").union(
            changes_df.filter("NOT value <=> 0")
        )

    with tables.transaction() as transaction:
        initial_df = rows.plain(key=[1, 2, 10, 20], value=[1, 2, 3, 4])
        transaction.declare("t", dict(initial_df.dtypes), slice_by="key div 10")
        transaction.replace("t", initial_df)
    before_df = tables.table("t")
    with tables.transaction() as transaction:
        changes_df = rows.plain(key=[1, 10, 30], value=[None, 0, 5])
        assert upsert(transaction, "t", changes_df, merge_deleting_zeros).updated == 3
    after_df = tables.table("t")
    assert row_multiset(after_df) == {(1, None): 1, (2, 2): 1, (20, 4): 1, (30, 5): 1}
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "slice=2" in unchanged_file and before_df.count() == 4
    assert "Exchange" not in get_executed_plan(after_df)


def test_small_partitions_are_written_in_parallel_as_one_file_each(spark, tables):
    with tables.transaction() as transaction:
        source_df = spark.range(8000).selectExpr("id", "xxhash64(id) AS value")
        transaction.declare("t", dict(source_df.dtypes), slice_by="id % 40")
        transaction.replace("t", source_df)
    stored_df = tables.table("t")
    task_ids = [Path(file).name.split("-")[1] for file in stored_df.inputFiles()]
    assert len(task_ids) == 40 and len(set(task_ids)) >= min(
        2, spark.sparkContext.defaultParallelism
    )
    assert row_multiset(stored_df) == row_multiset(source_df)


def test_overlapping_config_overrides_restore_original_value(spark):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    overrides = [changed_settings(spark, {config_key: "77"}) for _ in range(2)]
    for override in overrides:
        override.__enter__()
    for override in overrides:
        override.__exit__(None, None, None)
    assert spark.conf.get(config_key) == original_value


def test_external_files_are_attached_once_and_never_modified(
    spark, rows, folders, tmp_path
):
    source_path = Path(folders["given"]) / "fact_sales.parquet"
    original_mtime = source_path.stat().st_mtime_ns
    row_count = spark.read.parquet(str(source_path)).count()
    for _ in range(2):
        warehouse = Warehouse.over(
            spark, folders["given"], ["fact_sales"], str(tmp_path)
        )
    rows.store(warehouse, fact_sales=[{"date_key": 19990101}])
    assert warehouse.table("fact_sales").count() == row_count + 1
    assert warehouse.table("fact_sales").filter("year_month = 199901").count() == 1
    assert source_path.stat().st_mtime_ns == original_mtime


def test_run_aggregation_uses_first_start_and_last_end_event(rows):
    def make_event(status, second, **overrides):
        return {
            "status": status,
            "logged_at": f"2025-01-01 00:00:{second}",
            **overrides,
        }

    events_df = rows(
        "etl_log_events",
        make_event("Inicio", "20", process_name="again"),
        make_event("Inicio", "10.9", process_name="first"),
        make_event("Fin", "30.1", rows_inserted=5),
        make_event("Error", "30.1", error_message="late"),
        make_event("Inicio", "00", log_id=2, process_name="open"),
        make_event("Fin", "00", log_id=3),
        make_event("Inicio", "00", log_id=None),
    )
    runs_df = aggregate_run_events(events_df.union(events_df)).orderBy("log_id")
    assert values(
        runs_df, "process_name", "status", "duration_seconds", "rows_inserted"
    ) == [
        ("first", "Error", 20, None),
        ("open", "Inicio", None, None),
    ]


def test_run_log_shows_in_progress_and_completed_runs(warehouse):
    start_time = datetime.now()
    with warehouse.journal.run("job", "batch") as counts:
        assert values(warehouse.table("etl_run_log"), "status") == ["Inicio"]
        counts["rows_inserted"] = 3
    (run,) = warehouse.table("etl_run_log").collect()
    assert (run.process_name, run.status, run.batch_id) == ("job", "Fin", "batch")
    assert start_time <= run.started_at <= run.ended_at
    assert run.rows_inserted == 3 and run.user_name and run.host_name


def test_run_can_be_finished_by_another_job(spark, warehouse):
    log_id = warehouse.journal.start("job")
    Warehouse(spark, warehouse.root).journal.finish(log_id, "gave up", rows_processed=2)
    actual = values(
        warehouse.table("etl_run_log"), "log_id", "status", "rows_processed"
    )
    assert actual == [(log_id, "Error", 2)]


def test_materialized_tables_are_deleted_on_drop_or_when_load_ends(spark, warehouse):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    def load(transaction):
        scoped_dfs.extend(materialize_lookups(spark.range(1), spark.range(2)))
        return LoadResult()

    (unscoped_df,), scoped_dfs = materialize_lookups(spark.range(1)), []
    run_step(warehouse, "job", load)
    assert list(map(exists, [unscoped_df, *scoped_dfs])) == [True, False, False]
    drop_materialized(unscoped_df)
    assert not exists(unscoped_df)


def test_materialized_tables_are_written_to_shared_folder(spark):
    df, metrics = materialized(spark.range(4), top=F.max("id"))
    assert metrics == {"rows": 4, "top": 3}
    shared_folder = Path(get_shared_folder(spark).removeprefix("file:"))
    assert shared_folder.parent.name.startswith("shared")
    assert all(str(shared_folder) in path for path in df.inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
