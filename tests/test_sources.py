import uuid
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id

from areajoin.plans import settings
from areajoin.plans.lineage import CHECKPOINT_DIR, new_folder
from areajoin.sources.jdbc import SETTINGS_PREFIX, JdbcDatabase
from areajoin.sources.journal import Journal
from areajoin.sources.json_lines import read_json_lines
from areajoin.sources.snapshots import SnapshotTable
from areajoin.sources.upserts import UpsertTable
from areajoin.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_rows

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def with_injected_failure(df):
    """Return the DataFrame with an assertion that fails the job when the row with id 2 is evaluated."""
    return df.filter(assert_true(col("id") != 2, "stopped").isNull())


@pytest.fixture
def database(spark) -> JdbcDatabase:
    return JdbcDatabase(
        spark,
        {
            "url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
            "numPartitions": "3",
        },
    )


def test_journal_persists_entries_and_rejects_concurrent_writer(spark, tmp_path):
    for number in range(1, 7):
        Journal(spark, str(tmp_path)).record({"number": number})
        assert Journal(spark, str(tmp_path)).latest == {"number": number}
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.record({})
    with pytest.raises(FileExistsError):
        second_writer.record({})


def test_failed_overwrite_leaves_snapshot_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.overwrite(spark.range(2), step=1)
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(with_injected_failure(spark.range(9)), step=2)
    reopened = SnapshotTable(spark, str(tmp_path))
    assert (sorted(collect_rows(reopened.read())), reopened.progress) == (
        [(0,), (1,)],
        {"step": 1},
    )


def test_previous_snapshots_stay_readable_and_are_listed_as_superseded(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.overwrite(spark.range(1))
    previous_df = table.read()
    table.overwrite(previous_df.selectExpr("id + 5 AS id"))
    assert (collect_rows(previous_df), collect_rows(table.read())) == ([(0,)], [(5,)])
    assert collect_rows(spark.read.parquet(*table.superseded_folders())) == [(0,)]


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "day")
    table.append(
        spark.createDataFrame(
            [(1, MONDAY), (2, TUESDAY), (3, None)], "id int, day date"
        )
    )
    folders_before = table.folders_by_part
    table.overwrite(
        table.read({str(TUESDAY)}).withColumn("id", lit(20)), {str(TUESDAY)}
    )
    assert_same_rows(
        collect_rows(table.read()), [(1, MONDAY), (20, TUESDAY), (3, None)]
    )
    assert [
        day
        for day in folders_before
        if folders_before[day] != table.folders_by_part[day]
    ] == [str(TUESDAY)]


def test_small_appends_are_compacted(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    for number in range(20):
        table.append(spark.range(number, number + 1, numPartitions=1))
    assert sorted(collect_rows(table.read())) == [(number,) for number in range(20)]
    assert sum(map(len, table.folders_by_part.values())) < 8


def test_upsert_stores_one_row_per_key_and_rewrites_only_affected_buckets(
    any_session, tmp_path
):
    snapshot_table = SnapshotTable(any_session, str(tmp_path), bucket_column="id")
    upsert_table = UpsertTable(
        snapshot_table, ["id"], lambda df: df.groupBy("id").agg(F.max("n").alias("n"))
    )

    def upsert(ids: range, n: int) -> set[str]:
        upsert_table.upsert(
            any_session.range(ids.start, ids.stop).withColumn("n", lit(n))
        )
        return set(snapshot_table.paths())

    initial_paths = upsert(range(200), 1)
    updated_paths = upsert(range(1), 2)
    replayed_paths = upsert(range(1), 2)
    assert (
        len(initial_paths) == 3
        and len(initial_paths - updated_paths) == 1
        and replayed_paths == updated_paths
    )
    assert upsert(range(200, 201), 3) > updated_paths
    stored_df = any_session.read.parquet(*snapshot_table.paths())
    assert sorted(collect_rows(stored_df)) == [
        (0, 2),
        *((key, 1) for key in range(1, 200)),
        (200, 3),
    ]
    assert initial_paths - updated_paths <= set(snapshot_table.superseded_folders())


def test_bucket_count_is_fixed_at_table_creation(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), bucket_column="id").overwrite(spark.range(50))
    new_session = spark.newSession()
    new_session.conf.set(settings.BUCKETS, 40)
    reopened = SnapshotTable(new_session, str(tmp_path), bucket_column="id")
    assert reopened.parts_of(new_session.range(50)) == reopened.folders_by_part.keys()


def test_failed_overwrite_leaves_managed_table_unchanged(spark):
    warehouse = Warehouse.create(spark)
    warehouse.overwrite("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        warehouse.overwrite("numbers", with_injected_failure(spark.range(9)))
    assert sorted(collect_rows(warehouse.read("numbers"))) == [(0,), (1,)]
    assert collect_rows(
        warehouse.overwrite("numbers", warehouse.read("numbers").filter("id > 0"))
    ) == [(1,)]
    assert [table.name for table in spark.catalog.listTables(warehouse.database)] == [
        "numbers"
    ]


def test_merge_schema_reads_column_added_after_table_registration(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "numbers.parquet"))
    warehouse = Warehouse.create(spark, str(tmp_path), ["numbers"])
    spark.sql("SELECT 1L AS id, 'late' AS note").write.parquet(
        str(tmp_path / "numbers.parquet"), mode="append"
    )
    assert sorted(collect_rows(warehouse.read("numbers", merge_schema=True))) == [
        (0, None),
        (1, "late"),
    ]


def test_managed_table_can_be_overwritten_after_failed_write(spark):
    warehouse = Warehouse.create(spark)
    with pytest.raises(Exception, match="stopped"):
        warehouse.overwrite("numbers", with_injected_failure(spark.range(9)))
    for _ in range(2):
        assert sorted(collect_rows(warehouse.overwrite("numbers", spark.range(2)))) == [
            (0,),
            (1,),
        ]
    assert collect_rows(
        warehouse.overwrite("numbers", spark.sql("SELECT 'new' AS shape, 1 AS id"))
    ) == [("new", 1)]
    assert spark.catalog.getTable(warehouse.qualified("numbers")).tableType == "MANAGED"


def test_table_registration_discovers_existing_partitions(spark, tmp_path):
    spark.range(2).withColumn("day", lit(MONDAY)).write.partitionBy("day").parquet(
        str(tmp_path / "numbers.parquet")
    )
    registered_df = Warehouse.create(spark, str(tmp_path), ["numbers"]).read("numbers")
    assert sorted(collect_rows(registered_df)) == [(0, MONDAY), (1, MONDAY)]


def test_jdbc_round_trip_preserves_strings(spark, database):
    # Synthetic edge-case values.
    rows = list(
        enumerate(
            [
                None,
                "",
                " padded\t\r ",
                "two\nlines",
                "港口 😀",
                "it's",
                "\\N",
                "x" * 70_000,
            ]
        )
    )
    database.overwrite(
        "texts", spark.createDataFrame([(99, "earlier")], "id bigint, text string")
    )
    stored_df = database.overwrite(
        "texts", spark.createDataFrame(rows + [(None, "")], "id bigint, text string")
    )
    assert_same_rows(collect_rows(stored_df), rows + [(None, "")])
    assert stored_df.rdd.getNumPartitions() == 3


def test_failed_overwrite_leaves_jdbc_table_unchanged(spark, database):
    database.overwrite("numbers", spark.range(2))
    with pytest.raises(Py4JJavaError):
        database.overwrite(
            "numbers",
            spark.range(5).selectExpr(
                "id", "IF(id = 4, double('NaN'), 0) AS unstorable"
            ),
        )
    assert sorted(collect_rows(database.read("numbers"))) == [(0,), (1,)]


def test_jdbc_overwrite_renames_table_instead_of_copying(spark, database, monkeypatch):
    database.overwrite("numbers", spark.range(2))
    statements, execute = [], JdbcDatabase._execute
    monkeypatch.setattr(
        JdbcDatabase,
        "_execute",
        lambda self, *sql: (statements.extend(sql), execute(self, *sql)),
    )
    assert collect_rows(database.overwrite("numbers", spark.range(7, 8))) == [(7,)]
    assert {statement.split()[0] for statement in statements} == {"RENAME", "DROP"}


def test_jdbc_read_balances_partitions_when_all_rows_share_one_plate(spark, database):
    df = spark.range(300).selectExpr(
        "CASE WHEN id > 1 THEN '113.' || id WHEN id = 1 THEN 'N/A' END AS longitude"
    )
    stored_df = database.overwrite("places", df.withColumn("plate_id", lit(0)))
    partition_sizes = [
        count
        for _, count in collect_rows(stored_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 300 and max(partition_sizes) <= 120


def test_jdbc_update_changes_only_matched_rows_and_listed_columns(spark, database):
    schema = "id bigint, name string, note string"
    database.overwrite(
        "things",
        spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")], schema),
    )
    updates_df = spark.createDataFrame(
        [(1, None, "?"), (3, "C", "?"), (4, "D", "?")], schema
    )
    database.update("things", updates_df, "id", ["name"])
    assert_same_rows(
        collect_rows(database.read("things")),
        [(1, None, "x"), (2, "b", "y"), (3, "C", "z")],
    )


def test_jdbc_options_come_from_session_config_and_repr_hides_password(spark):
    session = spark.newSession()
    assert JdbcDatabase.configured(session) is None
    # Dummy password.
    session.conf.set(f"{SETTINGS_PREFIX}password", "not-a-real-one")
    with pytest.raises(ValueError, match="url"):
        JdbcDatabase.configured(session)
    session.conf.set(f"{SETTINGS_PREFIX}url", "jdbc:derby:memory:unused")
    database = JdbcDatabase.configured(session)
    assert database.options[
        "password"
    ] == "not-a-real-one" and "not-a-real-one" not in repr(database)


def test_malformed_json_lines_yield_null_records(spark, tmp_path):
    malformed = [
        '{"name": "cut", "id": 2',
        '{"name": "wrong type", "id": "x"}',
        "",
        "null",
        '[{"id": 3}]',
    ]
    malformed += [
        '{"id": 4}{"id": 5}',
        '{"id": 4},{"id": 5}',
        '{"id": 6} garbage',
        '{"id": 7}] x',
        '{"id": 8},0]',
    ]
    (tmp_path / "day=2024-03-04").mkdir()
    (tmp_path / "day=2024-03-04" / "lines.json").write_text(
        "\n".join(['{"name": " a\\n", "id": 1}', *malformed])
    )
    lines_df = read_json_lines(
        spark, str(tmp_path), "name string, id bigint", "day date"
    )
    assert sorted(
        line
        for (line,) in collect_rows(lines_df.filter("record IS NULL").select("line"))
    ) == sorted(malformed)
    assert collect_rows(
        lines_df.filter("record IS NOT NULL").select("record.*", "day")
    ) == [(" a\n", 1, MONDAY)]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert new_folder(spark, "test").startswith(checkpoint_dir) and new_folder(
        spark, "test"
    ) != new_folder(spark, "test")
