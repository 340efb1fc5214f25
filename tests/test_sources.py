"""Test text I/O, output publishing, scratch storage and versioned tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starsift.operators.ranking import number_lines
from starsift.sources.folders import (
    record_or_validate_run_args,
    exists,
    publishing,
    require_inputs,
)
from starsift.sources.text_files import (
    read_delimited,
    read_lines,
    read_stopwords,
    write_delimited,
)
from starsift.sources.versioned import (
    AppendTable,
    UpsertTable,
    PartitionedTable,
    SnapshotTable,
)
from starsift.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    RollingTable,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.comparing import assert_rows_equal
from tests.files import (
    SimulatedCrash,
    read_part_file_lines,
    stopping_before,
    write_lines,
)

SCHEMA = "key string, n bigint"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


def test_read_lines_preserves_order_across_files_and_splits(cluster_like, tmp_path):
    lines = [f"line {number}" for number in range(1, 12_001)]
    write_lines(tmp_path / "a.txt", lines[:50])
    write_lines(tmp_path / "b.txt", lines[50:])
    lines_df = read_lines(cluster_like, str(tmp_path))
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 4
    assert [row.raw_line for row in lines_df.orderBy("line_no").collect()] == lines
    assert_rows_equal(
        number_lines(lines_df).drop("file_name"), enumerate(lines, start=1)
    )


def test_read_lines_decodes_file_names_and_strips_line_endings(spark, tmp_path):
    (tmp_path / "a b+100%.txt").write_bytes(b"one\r\n\r\nlast")
    expected = [("a b+100%.txt", line) for line in ("one", "", "last")]
    assert_rows_equal(read_lines(spark, str(tmp_path)).drop("line_no"), expected)


def test_stopwords_are_read_without_normalization(spark, tmp_path):
    path = write_lines(tmp_path / "stopwords.txt", ["a", "", "A b ", "a"])
    assert_rows_equal(read_stopwords(spark, path), [("a",), ("a",), ("A b ",)])


def test_delimited_rows_round_trip_without_quoting(spark, frame, tmp_path):
    rows = [(' "a", \\ ', 1), (None, 2), ("#", None), (None, None)]
    write_delimited(frame(*rows), str(tmp_path / "out"))
    assert read_part_file_lines(tmp_path / "out") == [
        ' "a", \\ \t1',
        "\t2",
        "#\t",
        "\t",
    ]
    assert_rows_equal(read_delimited(spark, str(tmp_path / "out"), SCHEMA), rows)


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(SimulatedCrash), publishing(
        spark, str(tmp_path / "out")
    ) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        assert not (tmp_path / "out").exists()
        raise SimulatedCrash
    assert list(tmp_path.iterdir()) == []


def test_existing_output_raises_and_is_not_overwritten(frame, tmp_path):
    write_lines(tmp_path / "out" / "part-0", ["precious"])
    with pytest.raises(FileExistsError):
        write_delimited(frame(("a", 1)), str(tmp_path / "out"))
    assert read_part_file_lines(tmp_path / "out") == ["precious"]


def test_require_inputs_reports_all_missing_paths(spark, tmp_path):
    existing_path = write_lines(tmp_path / "a.txt", [])
    require_inputs(spark, [existing_path, f"{tmp_path}/*.txt"])
    with pytest.raises(FileNotFoundError, match=r"b\.txt.*\*\.csv"):
        require_inputs(spark, [existing_path, f"{tmp_path}/b.txt", f"{tmp_path}/*.csv"])


def test_resuming_run_requires_same_arguments(spark, tmp_path):
    for _ in range(2):
        record_or_validate_run_args(spark, str(tmp_path / "run"), inputs=["a"], top=5)
    with pytest.raises(FileExistsError, match="other arguments"):
        record_or_validate_run_args(spark, str(tmp_path / "run"), inputs=["a"], top=6)


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_rolling_table_retains_only_latest_version(spark):
    rolling_table = RollingTable()
    unrelated_df = materialize(spark.range(1))
    first_df = rolling_table.advance(spark.range(3))
    second_df = rolling_table.advance(first_df.withColumn("id", F.col("id") + 10))
    assert not any(exists(spark, path) for path in first_df.inputFiles())
    assert_rows_equal(second_df.union(unrelated_df), [(0,), (10,), (11,), (12,)])


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_commits_are_idempotent_per_label(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path / "t"), SCHEMA)
    assert_rows_equal(table.read(), [])
    for label, n in (("first", 1), ("second", 2), ("first", 3)):
        table.commit(frame(("a", n)), label)
    assert_rows_equal(table.read(), [("a", 1), ("a", 2)])
    assert_rows_equal(table.read_commit("second"), [("a", 2)])


def test_snapshot_reads_are_isolated_and_commits_are_atomic(spark, frame, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.commit(frame(("old", 1)))
    snapshot_df = table.read()
    with stopping_before("commit="):
        table.commit(frame(("lost", 2)))
    assert_rows_equal(table.read(), [("old", 1)])
    table.commit(frame(("new", 3)))
    assert_rows_equal(snapshot_df, [("old", 1)])
    assert_rows_equal(table.read(), [("new", 3)])


def test_commit_overwrites_only_affected_partitions(spark, frame, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "key")
    table.commit(frame(("a/b%", 1), ("007", 2), (None, 3)))
    table.commit(frame(("a/b%", 4), ("a/b%", 5), (None, 6)))
    assert_rows_equal(table.read(), [("007", 2), ("a/b%", 4), ("a/b%", 5), (None, 6)])


def test_upsert_keeps_latest_row_per_key_including_nulls(spark, frame, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.commit(frame(("a", 1), ("b", 2), (None, 3)))
    table.commit(frame(("a", None), (None, 4)))
    assert_rows_equal(table.read(), [("a", None), ("b", 2), (None, 4)])
    assert_rows_equal(table.read(matching=frame(("b", 0))), [("b", 2)])


def test_compaction_preserves_sums_and_supersedes_old_commits(spark, frame, tmp_path):
    agg_exprs = [F.sum("n").alias("n")]
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], agg_exprs, compact_after=3
    )
    for label in ("w", "x", "y", "w", "z"):
        table.commit(frame(("a", 1), (label, 1)), label)
    assert_rows_equal(table.read(), [("a", 4), ("w", 1), ("x", 1), ("y", 1), ("z", 1)])
    assert len(table.read().inputFiles()) == 2
    assert [folder[-2:] for folder in table.superseded_folders()] == ["=w", "=x", "=y"]


def test_small_batch_reads_only_matching_state_partition(spark, frame, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], compact_after=3, n_parts=8
    )
    table.commit(frame(*((f"key{n}", n) for n in range(200))), "all")
    table.commit(frame(("key7", -1)), "one")
    (target_partition,) = (
        partition.name for partition in tmp_path.glob("commit=one/key_part=*")
    )
    other_files = [
        path
        for path in tmp_path.glob("commit=all/*/*.parquet")
        if path.parent.name != target_partition
    ]
    assert len(other_files) == 7
    for path in other_files:
        # Corrupt the other partitions so that any attempt to read them fails.
        path.write_bytes(b"not Parquet")
    table.commit(frame(("key7", -2)), "compacts")
    assert_rows_equal(table.read(matching=frame(("key7", 0))), [("key7", -2)])
    assert len(table.superseded_folders()) == 2


def test_upsert_bounds_active_commits_without_listing_history(spark, frame, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], [F.sum("n").alias("n")], compact_after=2
    )
    table.labels = None
    for commit_no in range(6):
        table.commit(frame(("a", commit_no)), str(commit_no))
    assert_rows_equal(table.read(), [("a", 15)])
    assert len(table.read().inputFiles()) == 2


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        files = materialize(spark.range(2)).inputFiles()
    assert files and not any(exists(spark, path) for path in files)
    assert_rows_equal(outer_df, [(0,)])
