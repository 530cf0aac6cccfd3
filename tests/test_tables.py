from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from claimsflow.jobs.migrations import migrate_money_to_decimal
from claimsflow.schemas import INT, TEXT, schema
from claimsflow.sources.rewrite import upsert
from claimsflow.sources.table import SchemaChangeError, Table
from tests.builders import list_parquet_files, make_df
from tests.comparison import collect_sorted_tuples

COLUMNS = "key string, n int, part int"


@pytest.fixture
def parted(spark, tmp_path):
    table_schema = schema(key=TEXT, n=INT, part=INT)
    table = Table(
        spark, str(tmp_path / "a [table]"), table_schema, ("part",), rebalance=True
    )
    table.overwrite(make_df(spark, COLUMNS, [("a", 1, 1), ("b", 2, 2), ("c", 3, 3)]))
    return table


@pytest.fixture
def plain(spark, tmp_path):
    return Table(spark, str(tmp_path / "plain"))


def test_append_creates_table_then_adds_rows(spark, plain):
    assert not plain.exists()
    assert plain.append(spark.range(2)) == {"rows": 2}
    assert plain.append(spark.range(0)) == {"rows": 0}
    plain.append(spark.range(1))
    assert collect_sorted_tuples(plain.read()) == [(0,), (0,), (1,)]


def test_write_enforces_stored_schema_unless_replace_schema_is_set(spark, plain):
    plain.overwrite(spark.range(1))
    string_id_df = make_df(spark, "id string", [("x",)])
    for write in (plain.overwrite, plain.append):
        with pytest.raises(SchemaChangeError, match="id is bigint, not string"):
            write(string_id_df)
    assert collect_sorted_tuples(plain.read()) == [(0,)]
    plain.overwrite(string_id_df, replace_schema=True)
    assert collect_sorted_tuples(plain.read()) == [("x",)]


def test_self_overwrite_removes_stale_partitions(parted):
    counts = parted.overwrite(parted.read().where("n > 1"), tally={"large": "n > 2"})
    assert counts == {"rows": 2, "large": 1}
    assert collect_sorted_tuples(parted.read()) == [("b", 2, 2), ("c", 3, 3)]


def test_failed_overwrite_leaves_partitioned_table_unchanged(parted):
    files_before = list_parquet_files(parted.path)
    failing_df = parted.read().withColumn(
        "n", expr("IF(n = 3, raise_error('made to fail'), n)")
    )
    with pytest.raises(Exception, match="made to fail"):
        replace(parted, rebalance=False).overwrite(failing_df)
    assert list_parquet_files(parted.path) == files_before


@pytest.mark.parametrize("first_write", [Table.overwrite, Table.append])
def test_failed_overwrite_leaves_unpartitioned_table_unchanged(
    spark, plain, first_write
):
    first_write(plain, spark.range(3))
    failing_df = plain.read().selectExpr(
        "IF(id = 2, raise_error('made to fail'), id) AS id"
    )
    with pytest.raises(Exception, match="made to fail"):
        plain.overwrite(failing_df)
    assert collect_sorted_tuples(plain.read()) == [(0,), (1,), (2,)]

    plain.overwrite(plain.read().where("id = 1"))
    plain.append(spark.range(1))
    assert collect_sorted_tuples(plain.read()) == [(0,), (1,)]
    assert spark.read.parquet(plain.path).count() == 2
    plain.overwrite(spark.range(0))
    assert collect_sorted_tuples(plain.read()) == []


def test_empty_initial_overwrite_adds_no_extra_columns(spark, plain):
    plain.overwrite(spark.range(0))
    assert plain.read().columns == ["id"]


def test_failed_initial_overwrite_is_not_read_as_empty_table(spark, plain):
    table = replace(plain, schema=spark.range(1).schema)
    with pytest.raises(Exception, match="made to fail"):
        table.overwrite(
            spark.range(1).selectExpr("bigint(raise_error('made to fail')) AS id")
        )
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path / "none"), partition_by=("part",))
    table.overwrite(make_df(spark, COLUMNS, []))
    assert table.stored_schema().names == ["key", "n", "part"]
    table.overwrite(make_df(spark, COLUMNS, [("a", 1, 1)]))
    assert collect_sorted_tuples(table.read()) == [("a", 1, 1)]


def test_upsert_moves_and_deletes_keys_without_rewriting_other_partitions(
    spark, parted
):
    unaffected_files = list_parquet_files(f"{parted.path}/part=3")
    changes_df = make_df(spark, COLUMNS, [("a", 10, 4), ("b", -1, 9), (None, 5, 4)])
    for _ in range(2):
        upsert(parted, changes_df, "key", delete_if="n < 0")
        assert collect_sorted_tuples(parted.read()) == [
            ("a", 10, 4),
            ("c", 3, 3),
            (None, 5, 4),
        ]
    assert list_parquet_files(f"{parted.path}/part=3") == unaffected_files


@pytest.mark.parametrize("name", ["", "..", "../gold", "a/b", "_hidden"])
def test_rejects_unsafe_table_names(lake, name):
    with pytest.raises(ValueError, match="name of a table"):
        lake.table("bronze", name)


@pytest.mark.parametrize("partition_by", [(), ("load",)])
def test_decimal_migration_accounts_for_every_value(spark, plain, partition_by):
    table = replace(plain, partition_by=partition_by)
    rows = [
        ("a", " 1.005", "007"),
        ("a", " 1.005", "007"),
        ("b", "$4", "007"),
        ("c", None, "8"),
    ]
    table.overwrite(make_df(spark, "key string, fee string, load string", rows))
    report = migrate_money_to_decimal(table, ["fee"])
    assert collect_sorted_tuples(report) == [
        ("fee", "string", "decimal(10,2)", 2, 1, Decimal("2.02"))
    ]
    converted = ("a", Decimal("1.01"), "007")
    assert collect_sorted_tuples(table.read_as_stored()) == [
        converted,
        converted,
        ("b", None, "007"),
        ("c", None, "8"),
    ]
