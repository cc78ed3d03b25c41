"""Raw CSV extracts into staging: text kept byte for byte, header checked, append-only."""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfcast.schemas import STAGING, STG_SALES
from shelfcast.sources.extracts import HeaderMismatch, append_staging, has_line_breaks, read_raw_csv


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="extract-")
    path = os.path.join(folder, "sales.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_text_is_kept_verbatim_and_only_empty_fields_are_null(spark):
    # Made-up extract lines with padding, leading zeros, tokens, quotes and a line break.
    path = _write('﻿sale_id,date,store_id,product_id,units\n'
                  '007, 4/1/2024 ,NA,n/a,"3 units"\n'
                  '8,2024-04-02,,"a,b","say ""hi""\nthere"\n'
                  '8,2024-04-02,,"a,b","say ""hi""\nthere"\n')
    rows = [tuple(r) for r in read_raw_csv(spark, path, STG_SALES).collect()]
    assert rows == [("007", " 4/1/2024 ", "NA", "n/a", "3 units"),
                    ("8", "2024-04-02", None, "a,b", 'say "hi"\nthere'),
                    ("8", "2024-04-02", None, "a,b", 'say "hi"\nthere')]


def test_columns_bind_by_header_name(spark):
    path = _write("sale_id,store_id,date,product_id,units\n1,2,3,4,5\n")
    assert read_raw_csv(spark, path, STG_SALES).first().asDict() == {
        "sale_id": "1", "date": "3", "store_id": "2", "product_id": "4", "units": "5"}


def test_empty_lines_of_a_one_column_extract_are_rows(spark):
    path = _write('\ufeffdate\n1/2/2024\n\n"1/3/2024"\n \n')
    assert [r.date for r in read_raw_csv(spark, path, STAGING["stg_calendar"]).collect()] == ["1/2/2024", None, "1/3/2024", " "]


def test_a_file_with_other_header_names_is_rejected(spark):
    path = _write("sale_id,store,date,product_id,units\n1,2,3,4,5\n")
    with pytest.raises(HeaderMismatch):
        read_raw_csv(spark, path, STG_SALES)


def test_appending_twice_doubles_rows(spark):
    path = _write("sale_id,date,store_id,product_id,units\n1,4/1/2024,1,1,1\n1,4/1/2024,1,1,1\n")
    target = os.path.join(tempfile.mkdtemp(prefix="staging-"), "stg_sales")
    append_staging(read_raw_csv(spark, path, STG_SALES), target)
    append_staging(read_raw_csv(spark, path, STG_SALES), target)
    assert spark.read.parquet(target).count() == 4


def test_an_extract_without_line_breaks_is_split_between_tasks(spark):
    # Made-up lines with quotes, commas, padding and a byte order mark.
    lines = [f'{i},4/1/2024,"1","a,""{i}""", x ' for i in range(2000)]
    path = _write("\ufeffsale_id,date,store_id,product_id,units\n" + "\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = read_raw_csv(spark, path, STG_SALES)
        assert got.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, got.collect())) == sorted((str(i), "4/1/2024", "1", f'a,"{i}"', " x ") for i in range(2000))
        assert not has_line_breaks(spark, path)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, read_raw_csv(spark, path, STG_SALES, multiline=True).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
