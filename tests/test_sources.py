"""File sources: LIBSVM and JSON readers agree with the table parsers."""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sparkwright.plans import svm
from sparkwright.sources.files import read_json_lines, read_libsvm, read_text_folder


def test_libsvm_reader_matches_line_parser(spark, sf_dir, scratch):
    lines = spark.read.parquet(f"{sf_dir}/svm_lines.parquet").where(F.col("file_name").startswith("regression-"))
    folder = os.path.join(scratch, "svm")
    lines.orderBy("line_no").select("value").coalesce(1).write.text(folder)
    parsed = svm.svm_lines_load(spark, sf_dir).where(F.col("file_name").startswith("regression-"))
    size = parsed.first()["size"]
    read = read_libsvm(spark, folder, size).select("label", vector_to_array("features").alias("x"))
    expected = parsed.select(
        "label",
        F.transform(
            F.sequence(F.lit(0), F.lit(size - 1)),
            lambda i: F.coalesce(F.element_at(F.map_from_arrays("indices", "values"), i), F.lit(0.0)),
        ).alias("x"),
    )
    assert read.exceptAll(expected).count() == 0 and expected.exceptAll(read).count() == 0


def test_json_reader_nulls_absent_fields(spark, scratch):
    folder = os.path.join(scratch, "json")
    os.makedirs(folder)
    # Made-up profile lines for the test, one of them truncated.
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write('{"name": "a", "age": 3}\n{"name": "b"}\n{"age": \n')
    rows = read_json_lines(spark, folder).collect()
    assert [(r["name"], r["age"]) for r in rows[:2]] == [("a", 3), ("b", None)]
    assert rows[2]["_corrupt_record"] == '{"age": '


def test_text_folder_keeps_file_names(spark, scratch):
    folder = os.path.join(scratch, "txt")
    os.makedirs(folder)
    for name in ("x.txt", "y.txt"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("one two\n")
    rows = read_text_folder(spark, folder).collect()
    assert sorted(r["file_name"] for r in rows) == ["x.txt", "y.txt"]
