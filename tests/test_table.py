"""Test table loads and merges: resulting rows, which files are rewritten, and recovery from partial failures."""

from itertools import count
from pathlib import Path
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import list_data_files, create_df, collect_tuples, unreadable
from tillhouse.operators.merge import (
    STEP_COLUMN,
    add_to_totals,
    insert_new,
    update,
    upsert,
)
from tillhouse.sources import storage
from tillhouse.sources.files import FileLayout
from tillhouse.sources.storage import HadoopPath
from tillhouse.sources.table import Table, read_table

SCHEMA = "id int, value bigint, month int"
EXISTING_ROWS = [(None, 5, 3), (1, 10, 1), (2, 20, 1), (3, 30, 2), (4, 40, None)]


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "a table 100%"), ["month"])
    table.append(rows(*EXISTING_ROWS))
    return table


def test_empty_table_preserves_schema(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), ["month"])
    assert not table.exists()
    table.append(rows())
    assert table.exists() and table.read().dtypes == rows().dtypes
    assert table.greatest("id") == {"id": None}


@pytest.mark.parametrize("partition_by", [["month"], []])
def test_empty_append_adds_no_files(spark, tmp_path, rows, partition_by):
    table = Table(spark, str(tmp_path), partition_by)
    table.append(rows(*EXISTING_ROWS))
    files_before = list_data_files(tmp_path)
    table.append(rows())
    assert list_data_files(tmp_path) == files_before


def test_compression_defaults_to_zstd_unless_session_sets_codec(table, rows, configure):
    def get_codecs():
        footers = [
            pq.read_metadata(f"{table.path}/{name}")
            for name in list_data_files(table.path)
        ]
        return {footer.row_group(0).column(0).compression for footer in footers}

    assert get_codecs() == {"ZSTD"}
    configure({"spark.sql.parquet.compression.codec": "gzip"})
    table.append(rows((9, 90, 1)))
    assert get_codecs() == {"ZSTD", "GZIP"} and collect_tuples(table.read()) == [
        *EXISTING_ROWS,
        (9, 90, 1),
    ]


def test_append_rejects_schema_or_partitioning_mismatch(spark, table, rows):
    with pytest.raises(ValueError, match="partitioned by"):
        Table(spark, table.path, ["id"]).append(rows((9, 90, 1)))
    with pytest.raises(ValueError, match="value"):
        table.append(rows((9, 90, 1)).withColumn("value", lit("text")))


def test_failed_audit_rolls_back_staged_load(table, rows):
    with pytest.raises(SimulatedFailure), table.loading(rows((9, 90, 1))) as staged_df:
        assert collect_tuples(staged_df) == [(9, 90, 1)]
        assert collect_tuples(table.read()) == EXISTING_ROWS
        raise SimulatedFailure
    assert collect_tuples(table.read()) == EXISTING_ROWS
    assert not list(Path(table.path, "_loads").iterdir())


def test_load_interrupted_at_any_move_is_discarded_or_completed_by_next_job(
    spark, tmp_path, rows, monkeypatch
):
    upserted_rows = [(None, 5, 3), (1, 11, 2), (2, 20, 1), (3, 31, 4), (4, 40, None)]
    original_move, outcomes = HadoopPath.move_to, []
    for fail_at in count():
        path, move_counter = str(tmp_path / str(fail_at)), count()
        Table(spark, path, ["month"]).append(rows(*EXISTING_ROWS))

        def move_or_fail(source, target, move_counter=move_counter, fail_at=fail_at):
            if next(move_counter) == fail_at:
                raise SimulatedFailure
            original_move(source, target)

        with monkeypatch.context() as patch:
            patch.setattr(HadoopPath, "move_to", move_or_fail)
            try:
                upsert(
                    Table(spark, path, ["month"]), rows((1, 11, 2), (3, 31, 4)), ["id"]
                )
                break
            except SimulatedFailure:
                patch.undo()
                if fail_at:
                    with pytest.raises(RuntimeError, match="partly in place"):
                        read_table(spark, path)
                outcomes.append(collect_tuples(Table(spark, path, ["month"]).read()))
    assert len(outcomes) > 3
    assert outcomes == [EXISTING_ROWS] + [upserted_rows] * (len(outcomes) - 1)


def test_overwrite_replaces_table_but_rejects_non_table_directory(
    spark, tmp_path, table, rows
):
    table.overwrite(rows((9, 90, 1)))
    assert collect_tuples(table.read()) == [(9, 90, 1)]
    with pytest.raises(ValueError, match="no load has written"):
        Table(spark, str(tmp_path)).overwrite(rows())


def test_overwriting_table_with_itself_compacts_files(table, rows):
    table.append(rows((9, 90, 1)))
    table.overwrite(table.read())
    assert collect_tuples(table.read()) == [*EXISTING_ROWS, (9, 90, 1)]
    assert len(list_data_files(table.path)) == 4


def test_insert_new_appends_all_rows_of_new_keys_without_rewriting_files(table, rows):
    files_before = list_data_files(table.path)
    for _ in range(2):
        insert_new(table, rows((None, 0, 1), (1, 0, 1), (5, 50, 1), (5, 51, 2)), ["id"])
        assert collect_tuples(table.read()) == [*EXISTING_ROWS, (5, 50, 1), (5, 51, 2)]
    assert files_before < list_data_files(table.path)


def test_upsert_moves_rows_across_partitions_and_rewrites_only_affected_files(
    spark, table, rows
):
    files_before = list_data_files(table.path)
    upsert(table, rows((None, 6, 3), (4, None, 1), (5, 50, 2)), ["id"])
    expected = [
        (None, 6, 3),
        (1, 10, 1),
        (2, 20, 1),
        (3, 30, 2),
        (4, None, 1),
        (5, 50, 2),
    ]
    assert (
        collect_tuples(table.read())
        == collect_tuples(spark.read.parquet(table.path))
        == expected
    )
    assert {
        name.split("/")[0] for name in files_before & list_data_files(table.path)
    } == {"month=1", "month=2"}
    assert len(list(Path(table.path, "_replaced").rglob("*.parquet"))) == 2


def test_upsert_handles_special_characters_in_partition_values(spark, tmp_path):
    table, labels = Table(spark, str(tmp_path), ["label"]), [
        "a/b",
        "50% + tax",
        "x=y?",
        "é #1",
    ]
    for value in (1, 2):
        upsert(
            table,
            create_df(
                spark, "value int, label string", [(value, label) for label in labels]
            ),
            ["label"],
        )
    assert collect_tuples(table.read()) == [(2, label) for label in sorted(labels)]


def test_update_sets_only_given_columns_including_nulls(spark, table, rows):
    updates_df = create_df(
        spark, "id int, value bigint", [(1, None), (None, 7), (99, 0)]
    )
    update(table, updates_df, ["id"], inserts=rows((5, 50, 2)))
    assert collect_tuples(table.read()) == [
        (None, 7, 3),
        (1, None, 1),
        (2, 20, 1),
        (3, 30, 2),
        (4, 40, None),
        (5, 50, 2),
    ]


def test_hash_collisions_do_not_rewrite_unaffected_files(table, rows, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.files.SLOTS", 1)
    monkeypatch.setattr(storage, "PORTION", 1)
    files_before = list_data_files(table.path)
    upsert(table, rows((3, 31, 2), (4, 41, None)), ["id"])
    assert collect_tuples(table.read()) == [
        *EXISTING_ROWS[:3],
        (3, 31, 2),
        (4, 41, None),
    ]
    assert len(files_before & list_data_files(table.path)) == 2


def test_files_are_moved_concurrently(table, rows, monkeypatch):
    original_move = HadoopPath.move_to
    barrier = Barrier(3, timeout=20)

    def move_after_barrier(source, target):
        if target.name.endswith(".parquet"):
            barrier.wait()
        original_move(source, target)

    monkeypatch.setattr(HadoopPath, "move_to", move_after_barrier)
    table.append(rows((7, 0, 1), (8, 0, 2), (9, 0, 3)))
    assert table.read().count() == len(EXISTING_ROWS) + 3


def test_upsert_skips_other_key_ranges_but_reads_files_without_a_range(
    spark, table, rows
):
    clustered_table = Table(
        spark, table.path, ["month"], FileLayout(key="id", range_bits=4)
    )
    clustered_table.append(rows((-9, 0, 1), (100, 0, 1), (200, 0, 1), (300, 0, 1)))
    (other_range_file,) = Path(table.path).glob("month=1/r4-12.*")
    with unreadable(other_range_file):
        upsert(
            clustered_table,
            rows((None, 1, 3), (-9, 1, 1), (100, 1, 2), (300, 1, 1)),
            ["id"],
        )
    assert collect_tuples(table.read()) == [
        (None, 1, 3),
        (-9, 1, 1),
        *EXISTING_ROWS[1:],
        (100, 1, 2),
        (200, 0, 1),
        (300, 1, 1),
    ]


def test_entries_are_counted_exactly_once_after_failure_between_ledger_and_totals(
    spark, tmp_path, rows
):
    totals = Table(spark, f"{tmp_path}/totals")
    ledger = Table(spark, f"{tmp_path}/ledger", filing=FileLayout(STEP_COLUMN))

    def sum_by_month(entries_df):
        return entries_df.groupBy("month").agg(F.sum("value").alias("value"))

    def fail_aggregation(entries_df):
        raise SimulatedFailure

    add_to_totals(totals, ledger, rows((1, 1, None)), sum_by_month, ["month"])
    with pytest.raises(SimulatedFailure):
        add_to_totals(totals, ledger, rows((2, 10, None)), fail_aggregation, ["month"])
    for entries_df in (rows((3, 100, 2)), rows()):
        add_to_totals(totals, ledger, entries_df, sum_by_month, ["month"])
    assert collect_tuples(totals.read(), "month", "value") == [(None, 11), (2, 100)]


def test_delta_table_is_not_treated_as_plain_parquet(spark, table):
    Path(table.path, "_delta_log").mkdir()
    with pytest.raises(Exception, match="(?i)delta"):
        read_table(spark, table.path).count()
    with pytest.raises(ValueError, match="Delta"):
        Table(spark, table.path)
