import pytest

from lumenvec.sources.tables import SchemaMismatch, read_table, table_path


def _write(spark, folder, columns):
    spark.sql(f"SELECT {columns}").write.parquet(table_path(folder, "instructors"))


def test_a_table_is_read_by_its_declared_columns(spark, tmp_path):
    _write(spark, str(tmp_path), "'extra' AS note, true AS embedding_needed, 'Ada' AS name, 1L AS id")
    found = read_table(spark, str(tmp_path), "instructors")
    assert found.columns == ["id", "name", "embedding_needed"]
    assert [tuple(r) for r in found.collect()] == [(1, "Ada", True)]


def test_a_missing_column_fails(spark, tmp_path):
    _write(spark, str(tmp_path), "1L AS id, true AS embedding_needed")
    with pytest.raises(SchemaMismatch, match="missing column name"):
        read_table(spark, str(tmp_path), "instructors")


def test_a_wrong_type_fails(spark, tmp_path):
    _write(spark, str(tmp_path), "'1' AS id, 'Ada' AS name, true AS embedding_needed")
    with pytest.raises(SchemaMismatch, match="column id is string"):
        read_table(spark, str(tmp_path), "instructors")
