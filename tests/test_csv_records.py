"""CSV files shared by many tasks keep their records whole and know each record's line."""

from __future__ import annotations

import csv
import io
import random

import pytest

from starforge.sources.csv_ingest import ingest_csv, numbered_records, read_csv_table

HEADER = "product_category_name,product_category_name_english\n"


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "60")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_records_across_blocks_are_whole_and_numbered(spark, tmp_path, small_blocks):
    rnd = random.Random(3)
    want = {}
    for name in ("a.csv", "b.csv"):
        text, rows = HEADER, {}
        for _ in range(40):
            # Made-up fields with quotes, commas and line breaks, some longer than a block.
            row = ["".join(rnd.choices(["x", "é", '"', ",", "\n", "\r\n", " "], k=rnd.choice([1, 5, 90]))) for _ in range(2)]
            line = text.count("\n") + 1
            out = io.StringIO()
            csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=rnd.choice(["\n", "\r\n"])).writerow(row)
            text += out.getvalue()
            rows[line] = tuple(row)
        (tmp_path / name).write_bytes(text.encode())
        want[name] = rows
    got = {(r._file.rsplit("/", 1)[1], r._line) for r in numbered_records(spark, str(tmp_path)).collect() if r._line > 1}
    assert got == {(name, line) for name, rows in want.items() for line in rows}
    good, bad = read_csv_table(spark, str(tmp_path), "raw_category_translation")
    assert sorted(map(tuple, good.collect())) == sorted(r for rows in want.values() for r in rows.values())
    assert bad.count() == 0


def test_a_bad_line_after_a_long_record_is_reported_where_it_stands(spark, tmp_path, small_blocks):
    folder = tmp_path / "raw_category_translation"
    folder.mkdir()
    # The third record is made up to be malformed.
    (folder / "x.csv").write_text(HEADER + '"first\n' + "more\n" * 30 + 'last",one\n\nno comma\n"",\n')
    (row,) = ingest_csv(spark, str(tmp_path), str(tmp_path / "out"), ["raw_category_translation"]).collect()
    assert tuple(row) == ("raw_category_translation", 2, 1)
    (bad,) = spark.read.parquet(str(tmp_path / "out/_quarantine")).collect()
    assert bad._line == 35 and bad.record == "no comma"


def test_a_foreign_header_is_refused(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,b\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv_table(spark, str(tmp_path), "raw_category_translation")[0].collect()


def test_lines_of_text_are_not_shuffled(spark, tmp_path, capsys):
    (tmp_path / "x.csv").write_text(HEADER + "a,b\n" * 50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records = numbered_records(spark, str(tmp_path))
        records.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert records.count() == 51
