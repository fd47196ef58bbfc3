"""Test atomic table writes, quarantining, upserts and resumable runs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, when

from parkcast.errors import InputError
from parkcast.session import checkpoint, get_shared_dir
from parkcast.sinks import catalog, tables
from parkcast.sinks.formats import CSV_EMPTY_NULLS, CSV_NULL_TOKENS, PartitionLayout
from parkcast.sinks.workspace import Workspace
from tests.support import create_df, read_published, collect_sorted_rows


@pytest.fixture
def workspace(spark, out_dir):
    return Workspace(spark, out_dir)


def create_failing_df(spark):
    """Create a DataFrame whose last partition fails, to simulate a partial write."""
    return spark.range(0, 100, 1, 4).filter(assert_true(col("id") < 99).isNull())


def test_failed_replace_preserves_existing_rows(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(create_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.replace(spark.range(1))
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_replace_does_not_affect_existing_reader(spark, workspace):
    table = workspace.table("numbers")
    snapshot_df = table.replace(spark.range(2))
    table.replace(spark.range(5))
    assert snapshot_df.count() == 2


def test_multi_part_replace_is_atomic(spark, workspace):
    documents = workspace.documents("pair")
    documents.replace_together({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException):
        documents.replace_together({"a": spark.range(7), "b": create_failing_df(spark)})
    assert [documents.read(part).count() for part in "ab"] == [1, 1]


def test_write_is_skipped_when_tag_matches_latest_commit(spark, workspace):
    for tag, df in [
        ("one", spark.range(1)),
        ("one", create_failing_df(spark)),
        ("two", spark.range(1, 2)),
    ]:
        workspace.tagged(tag).table("log").append(df)
    assert collect_sorted_rows(workspace.table("log").read()) == [(0,), (1,)]


def test_reading_missing_table_raises(workspace):
    with pytest.raises(InputError, match="Nothing has been stored"):
        workspace.table("absent").read()


@pytest.mark.parametrize("problems", [[], [None], ["bad"], [None, "bad", None]])
def test_each_row_is_either_accepted_or_quarantined(spark, workspace, problems):
    table = workspace.screened("rows")
    accepted = table.replace(
        create_df(spark, "id int, problem string", enumerate(problems))
    )
    assert collect_sorted_rows(accepted) == [
        (n,) for n, problem in enumerate(problems) if not problem
    ]
    assert collect_sorted_rows(table.quarantined()) == [
        row for row in enumerate(problems) if row[1]
    ]


def test_upsert_updates_inserts_and_deletes(spark, workspace):
    def create_pairs_df(*rows):
        return create_df(spark, "key int, value string", rows)

    table = workspace.keyed("pairs", "key")
    table.upsert(create_pairs_df((1, "a"), (2, "b"), (3, "c")))
    table.upsert(
        create_pairs_df((2, None), (4, "d")),
        replacing=create_pairs_df((2, "b"), (3, "c")),
    )
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, None), (4, "d")]
    table.upsert(create_pairs_df((3, "back")))
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (2, None),
        (3, "back"),
        (4, "d"),
    ]


def test_compaction_preserves_rows(spark, workspace, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_RUN", 2)
    for batch_id in [0, 1, 1, 2, 3, 3, 4, 4]:
        batch_workspace = workspace.tagged(f"batch-{batch_id}")
        batch_df = create_df(
            spark,
            "key int, value int, problem string",
            [(batch_id % 2, batch_id, None)],
        )
        flagged_df = batch_df.withColumn("problem", when(col("value") == 1, "bad"))
        assert batch_workspace.screened("log").append(flagged_df).count() == (
            batch_id != 1
        )
        batch_workspace.keyed("latest", "key").upsert(batch_df)
    log = workspace.screened("log")
    assert [version.span for version in log.versions()] == [1, 4]
    assert collect_sorted_rows(log.read(), "value") == [(0,), (2,), (3,), (4,)]
    assert collect_sorted_rows(log.quarantined(), "value") == [(1,)]
    assert collect_sorted_rows(
        workspace.keyed("latest", "key").read(), "key", "value"
    ) == [(0, 4), (1, 3)]
    assert workspace.table("latest").read().count() == 3


def test_compaction_preserves_partition_layout(spark, workspace, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_RUN", 2)
    log = workspace.table("log", PartitionLayout("id % 3", ("id",)))
    for start in (0, 3, 6):
        log.append(spark.range(start, start + 3))
    assert [version.span for version in log.versions()] == [1, 2]
    assert collect_sorted_rows(log.read(slices=[1])) == [(1,), (4,), (7,)]


def test_partition_overwrite_preserves_other_partitions_even_after_failure(
    spark, workspace
):
    table = workspace.table("numbers", PartitionLayout("id % 3", ("id",)))
    for id_range in [(0, 3), (3, 5), (0, 0), (9, 11), (6, 8)]:
        table.replace_slices(spark.range(*id_range))
    with pytest.raises(PySparkException):
        table.replace_slices(create_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [(2,), (6,), (7,)]
    assert [version.number for version in table.versions()] == [5, 4, 1]


def test_catalog_table_is_not_dropped_when_schema_is_unchanged(
    spark, workspace, monkeypatch
):
    def run_sql_rejecting_drop(statement, **kwargs):
        assert "DROP" not in statement
        return original_sql(statement, **kwargs)

    original_sql = spark.sql
    assert (
        catalog.replace_table(workspace, "scratch", "steady", spark.range(3)).count()
        == 3
    )
    monkeypatch.setattr(spark, "sql", run_sql_rejecting_drop)
    catalog.replace_table(workspace, "scratch", "steady", spark.range(5))
    assert spark.table("scratch.steady").count() == 5


def test_failed_run_resumes_and_completed_run_restarts(spark, workspace):
    with pytest.raises(PySparkException), workspace.resumable("job") as run:
        run.table("first").replace(spark.range(1))
        run.table("second").replace(create_failing_df(spark))
    with workspace.resumable("job") as run:
        assert run.table("first").replace(create_failing_df(spark)).count() == 1
        assert run.table("second").replace(spark.range(2)).count() == 2
    with workspace.resumable("job") as run:
        assert run.table("first").replace(spark.range(3)).count() == 3


@pytest.mark.parametrize(
    "file_format, token", [(CSV_EMPTY_NULLS, ""), (CSV_NULL_TOKENS, "NULL")]
)
def test_csv_export_round_trips_and_reports_row_count(
    spark, workspace, out_dir, file_format, token
):
    rows = [(None, 1), (' say "hi", \\ ', None)]
    df = create_df(spark, "text string, number int", rows).coalesce(1)
    assert collect_sorted_rows(workspace.export("notes", df, file_format)) == rows
    [file] = Path(out_dir).glob("exports/notes/*/rows/*.csv")
    assert file.read_text().splitlines() == [
        "text,number",
        f"{token},1",
        f'" say ""hi"", \\ ",{token}',
    ]
    assert read_published(out_dir, "reports/notes") == [{"rows_written": 2}]


def test_catalog_tables_are_replaced_under_sanitized_names(spark, workspace, out_dir):
    catalog.replace_table(workspace, "scratch", "numbers", spark.range(3))
    catalog.replace_table(
        workspace, "scratch", "numbers", create_df(spark, "word string", [("a",)])
    )
    catalog.replace_table(workspace, "scratch", "../Numbers", spark.range(5))
    assert collect_sorted_rows(spark.sql("SELECT word FROM scratch.numbers")) == [
        ("a",)
    ]
    assert len(list(Path(out_dir, "tables", "scratch").iterdir())) == 2


def test_managed_table_is_never_dropped(spark, workspace):
    spark.range(2).write.saveAsTable("default.precious")
    with pytest.raises(InputError, match="isn't an external table"):
        catalog.replace_table(workspace, "default", "precious", spark.range(5))
    assert spark.table("default.precious").count() == 2


def test_checkpoints_and_default_outputs_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("checkpoint-*"))
    assert checkpoint(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("checkpoint-*")) > existing_checkpoints
    assert Workspace(spark).root.path.startswith(checkpoint_dir)


def test_cluster_requires_configured_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
