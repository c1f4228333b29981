"""Headed comma-separated text: types, line breaks in fields and reading in parallel."""

import pytest

from lookupforge.session import fresh_folder
from lookupforge.sources.csv import read_csv, read_csv_inferred


def _written(spark, lines):
    folder = fresh_folder(spark, "test-csv")
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(folder)
    return folder


def test_one_large_file_is_read_by_many_tasks(spark):
    folder = _written(spark, ["id,note", *(f'{i}," said ""{i}"", then left"' for i in range(5000))])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_csv_inferred(spark, folder)
        assert rows.rdd.getNumPartitions() > 4
        assert read_csv(spark, folder, rows.schema).rdd.getNumPartitions() > 4
        assert rows.dtypes == [("id", "bigint"), ("note", "string")]
        assert sorted(map(tuple, rows.collect())) == [(i, f' said "{i}", then left') for i in range(5000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("field", ["one\ntwo", "one\rtwo", "one\r\ntwo", '"\n"'])
def test_line_breaks_in_fields_are_kept(spark, field):
    quoted = field.replace('"', '""')
    folder = _written(spark, ["id,note", f'1,"{quoted}"', "2,", "3,plain"])
    rows = read_csv_inferred(spark, folder).orderBy("id").collect()
    assert [row["id"] for row in rows] == [1, 2, 3]
    assert rows[0]["note"].replace("\r\n", "\n") == field.replace("\r\n", "\n") and rows[1]["note"] is None
