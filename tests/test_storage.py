"""Tests for gold partitions, snapshots, batch tables, the run log and the catalog."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallylake.feeds import LONG, STRING, build_schema
from tallylake.sources.batches import BatchTable
from tallylake.sources.csv_feeds import write_csv
from tallylake.sources.files import RunLog
from tallylake.sources.gold_partitions import (
    GOLD_SCHEMA,
    GoldFolder,
    PublishResult,
    RewriteResult,
)
from tallylake.sources.keyed import KeyedTable
from tallylake.sources.scratch import materialize
from tallylake.sources.snapshots import MonthlyTable, Snapshot
from tallylake.sources.tables import register_table, replace_parquet
from tests.compare import assert_rows_equal, get_parquet_mtimes, get_physical_plan
from tests.samples import day, create_df

FIRST = day("01-01")
SECOND = day("01-02")
THIRD = day("01-03")
NOTES_TABLE = MonthlyTable(
    "notes", build_schema(partition=LONG, note=STRING), "partition"
)


@pytest.fixture
def gold(spark, tmp_path):
    table = GoldFolder(spark, str(tmp_path / "gold"))
    rows = [
        (FIRST, None, 1.0),
        (FIRST, "b", 2.0),
        (FIRST, "a", 3.0),
        (SECOND, "a", 4.0),
    ]
    table.publish(create_df(spark, GOLD_SCHEMA, rows))
    return table


def test_partition_is_single_file_sorted_by_subsidiary(gold, tmp_path):
    [path] = get_parquet_mtimes(tmp_path / "gold" / f"date={FIRST}")
    assert pq.ParquetFile(path).read()["subsidiary"].to_pylist() == ["a", "b", None]


def test_publish_adds_partitions_without_modifying_existing_files(
    spark, gold, tmp_path
):
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert gold.publish(
        create_df(spark, GOLD_SCHEMA, [(SECOND, "new", 9.0), (THIRD, "a", 5.0)])
    ) == PublishResult([THIRD], 5)
    assert gold.published() == {FIRST: 3, SECOND: 1, THIRD: 1}
    assert mtimes_before.items() < get_parquet_mtimes(tmp_path).items()


def test_publish_ignores_uncommitted_files_from_interrupted_write(
    spark, gold, tmp_path
):
    # Simulate an interrupted job by placing truncated files in its uncommitted output directories.
    for temp_dir in (
        f"date={THIRD}/_temporary/0",
        f"_temporary/0/task_202601010000_0001_m_000000/date={THIRD}",
    ):
        (tmp_path / "gold" / temp_dir).mkdir(parents=True)
        (tmp_path / "gold" / temp_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert gold.publish(create_df(spark, GOLD_SCHEMA, [(THIRD, "a", 5.0)])).dates == [
        THIRD
    ]
    assert_rows_equal(gold.read().where(F.col("date") == THIRD), [(THIRD, "a", 5.0)])


def test_rewrite_overwrites_selected_partitions_and_drops_empty_ones(spark, gold):
    updates_df = create_df(
        spark, GOLD_SCHEMA, [(FIRST, "c", 7.0), (day("01-09"), "not chosen", 8.0)]
    )
    assert gold.rewrite(updates_df, [FIRST, SECOND, THIRD]) == RewriteResult(
        [FIRST], [SECOND]
    )
    assert_rows_equal(gold.read(), [(FIRST, "c", 7.0)])
    assert gold.publish(create_df(spark, GOLD_SCHEMA, [(SECOND, "a", 5.0)])).dates == [
        SECOND
    ]


def test_register_replaces_catalog_entry_and_supports_partition_pruning(
    spark, gold, tmp_path
):
    gold.register("registered_gold")
    filtered_df = spark.sql(
        "SELECT gmv FROM registered_gold WHERE date = :day", {"day": SECOND}
    )
    assert_rows_equal(filtered_df, [(4.0,)])
    assert len(filtered_df.inputFiles()) == 1
    assert "PartitionFilters: [isnotnull(date" in get_physical_plan(filtered_df)

    other_table = GoldFolder(spark, str(tmp_path / "analysts' gold"))
    other_table.publish(create_df(spark, GOLD_SCHEMA, [(THIRD, "a", 5.0)]))
    other_table.register("registered_gold")
    assert_rows_equal(spark.table("registered_gold").select("gmv"), [(5.0,)])
    assert gold.read().count() == 4


def test_register_does_not_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("managed_elsewhere")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "managed_elsewhere", str(tmp_path), GOLD_SCHEMA)
    assert spark.table("managed_elsewhere").count() == 3


def test_replace_parquet_drops_old_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for partition in (1, 2):
        assert (
            replace_parquet(
                create_df(spark, NOTES_TABLE.schema, [(partition, "a")]),
                str(tmp_path),
                ["partition"],
            )
            == 1
        )
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [("a", 2)])


@pytest.mark.parametrize("write", [replace_parquet, write_csv])
@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_writers_do_not_overwrite_non_table_paths(spark, tmp_path, write, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def write_notes(spark, root, rows, months=None, commit=True):
    snapshot = Snapshot(spark, str(root))
    snapshot.replace(NOTES_TABLE, create_df(spark, NOTES_TABLE.schema, rows), months)
    if commit:
        snapshot.commit()
    return Snapshot(spark, str(root))


def test_snapshot_replaces_only_selected_months_and_only_on_commit(spark, tmp_path):
    rows = [
        (202601, "kept"),
        (202602, "old"),
        (202603, "emptied"),
        (None, "odd"),
        (-(2**63), "odd"),
        (202613, "odd"),
    ]
    write_notes(spark, tmp_path, rows)
    assert len(list((tmp_path / "notes").glob("month=*"))) == 4
    january_mtimes = get_parquet_mtimes(tmp_path / "notes" / "month=202601")

    assert_rows_equal(
        write_notes(
            spark, tmp_path, [(202603, "stopped")], {202602, 202603}, commit=False
        ).read(NOTES_TABLE),
        rows,
    )
    snapshot = write_notes(spark, tmp_path, [(202602, "new")], {202602, 202603})
    assert_rows_equal(snapshot.read(NOTES_TABLE), [rows[0], (202602, "new"), *rows[3:]])
    assert get_parquet_mtimes(tmp_path / "notes" / "month=202601") == january_mtimes


def test_snapshot_retention_is_bounded_and_keeps_previous_version_readable(
    spark, tmp_path
):
    previous_df = write_notes(spark, tmp_path, [(202601, "0")]).read(NOTES_TABLE)
    for run in range(1, 6):
        current_df = write_notes(spark, tmp_path, [(202601, str(run))]).read(
            NOTES_TABLE
        )
        assert_rows_equal(previous_df, [(202601, str(run - 1))])
        previous_df = current_df
    assert len(get_parquet_mtimes(tmp_path)) == 3


def test_writing_same_batch_id_overwrites_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "batches"), NOTES_TABLE.schema)
    assert_rows_equal(table.read(), [])
    for batch_id, rows in [
        (9, [(1, "z"), (2, "z")]),
        (10, [(1, "lost")]),
        (10, [(1, "a")]),
    ]:
        table.write(create_df(spark, NOTES_TABLE.schema, rows), batch_id)
    assert_rows_equal(table.read(), [(1, "z"), (2, "z"), (1, "a")])
    assert_rows_equal(table.read(through=9), [(1, "z"), (2, "z")])


@pytest.mark.parametrize(
    "size", [3, 20_000], ids=["bulk rewritten", "only updates merged"]
)
def test_keyed_table_returns_latest_values_and_compacts_files(
    spark, tmp_path, monkeypatch, size
):
    monkeypatch.setattr("tallylake.sources.keyed._UPDATES_PER_COMPACTION", 3)
    table = KeyedTable("notes", build_schema(id=LONG, note=STRING), ["id"])
    expected, base_mtimes = {}, None
    for updates in [
        {n: str(n) for n in range(size)},
        {1: "z", None: "z"},
        {2: None},
        {1: "a"},
        {None: "a"},
        {0: None},
    ]:
        snapshot = Snapshot(spark, str(tmp_path))
        table.update(
            snapshot,
            create_df(spark, table.schema, updates.items()).coalesce(1),
            removed=F.isnull("note"),
        )
        snapshot.commit()
        expected, base_mtimes = expected | updates, base_mtimes or get_parquet_mtimes(
            tmp_path
        )
        assert_rows_equal(
            table.read(snapshot), [row for row in expected.items() if row[1]]
        )
        assert len(table.read(snapshot).inputFiles()) <= 2
    assert len(get_parquet_mtimes(tmp_path)) <= 5
    assert (base_mtimes.items() <= get_parquet_mtimes(tmp_path).items()) == (size > 3)


def test_reading_large_updates_sorts_only_duplicate_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallylake.sources.keyed._LARGE_UPDATE_BYTES", 0)
    table = KeyedTable("notes", build_schema(id=LONG, note=STRING), ["id"])
    first_batch, second_batch = (
        dict.fromkeys([None, *range(start, start + 100)], str(start))
        for start in (0, 99)
    )
    third_batch = {1: None, 150: "again", 500: None}
    for updates in (first_batch, second_batch, third_batch):
        snapshot = Snapshot(spark, str(tmp_path))
        table.update(
            snapshot,
            create_df(spark, table.schema, updates.items()),
            removed=F.isnull("note"),
        )
        snapshot.commit()

    sort_inputs = []
    original_newest = KeyedTable._newest
    monkeypatch.setattr(
        KeyedTable,
        "_newest",
        lambda self, df: sort_inputs.append(df) or original_newest(self, df),
    )
    assert_rows_equal(
        table.read(snapshot),
        [row for row in (first_batch | second_batch | third_batch).items() if row[1]],
    )
    assert_rows_equal(sort_inputs[0].select("id"), [(None,), (1,), (99,), (150,)] * 2)


def test_run_log_returns_latest_record_and_rejects_duplicate_run(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "runs"))
    assert log.last() == {"run": 0}
    for run in range(1, 12):
        log.record(run, day=FIRST)
    assert log.last().items() > {"run": 11, "day": "2026-01-01"}.items()
    with pytest.raises(RuntimeError, match="another writer"):
        log.record(11)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3
