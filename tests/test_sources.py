"""Readers of raw files: line numbers across splits, dump folder scans, CSV, JSON, LIBSVM."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lakeflows.operators import movies as mv
from lakeflows.sources import read_csv, read_dump_files, read_json, read_libsvm, read_text_lines


def write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_line_numbers_hold_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    # Text made up for the test: long enough to be cut into many splits.
    files = {
        "a.txt": [f"line {i} of a " + "x" * (i % 50) for i in range(4000)],
        "b.txt": [f"b{i}" for i in range(10)],
        "c.txt": [""],
    }
    for name, lines in files.items():
        write(folder, name, lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file: dict = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.path), {})[r.line_no] = r.value
    for name, lines in files.items():
        assert by_file[name] == {i + 1: v for i, v in enumerate(lines)}


def test_line_numbers_feed_the_catalogue_jobs(spark):
    folder = tempfile.mkdtemp(prefix="catalog-")
    # Catalogue files made up for the test; the later file corrects movie 1.
    write(folder, "movies-1.csv", ["movieId,title,genres", "1,Old Title (1990),Drama", "2,Other (1991),Comedy"])
    write(folder, "movies-2.csv", ["movieId,title,genres", "1,New Title (1990),Drama|War"])
    lines = read_text_lines(spark, folder)
    table = {r.movie_id: r for r in mv.upsert_catalogue(mv.catalogue_movies(mv.parse_catalogue(lines))).collect()}
    assert table[1].title == "New Title (1990)" and table[1].source_line == 2
    assert table[2].source_line == 3


def test_dump_scan_reads_only_monthly_folders(spark):
    root = tempfile.mkdtemp(prefix="dumps-")
    # Page-count lines made up for the test.
    write(root, "processed-2016-01/a.combined", ["en A 1 1"])
    write(root, "processed-2016-02/b.combined", ["de B 2 2"])
    write(root, "top.combined", ["en Skipped 1 1"])
    write(root, "processed-2016-01/archive/c.combined", ["en Skipped 1 1"])
    write(root, "processed-2016-01/notes.txt", ["en Skipped 1 1"])
    got = sorted(r.value for r in read_dump_files(spark, root).collect())
    assert got == ["de B 2 2", "en A 1 1"]


def test_csv_json_and_libsvm_readers(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    # Small files made up for the test.
    csv_path = write(folder, "q.csv", ["questionName,questionUsage", '"Say ""Hi"", Joe",7', "plain,"])
    rows = read_csv(spark, csv_path).collect()
    assert rows[0].questionName == 'Say "Hi", Joe' and rows[1].questionUsage is None
    typed = read_csv(spark, csv_path, infer_types=True)
    assert dict(typed.dtypes)["questionUsage"] == "int"
    json_path = write(folder, "e.json", ['{"eventTimestamp": 1, "questions": [{"questionId": "q1"}]}', '{"eventTimestamp": 2}'])
    events = read_json(spark, json_path)
    assert events.select(F.explode("questions")).count() == 1
    svm_path = write(folder, "s.libsvm", ["1 1:0.5 3:2", "0 2:1"])
    samples = read_libsvm(spark, svm_path).collect()
    assert samples[0].features.size == 3 and samples[1].label == 0.0


def test_jobs_give_the_same_answer_on_plain_files(spark, data_root):
    from collections import defaultdict

    from lakeflows.operators import text as tx

    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "text_lines.parquet"))
    folder = tempfile.mkdtemp(prefix="words-")
    files = defaultdict(list)
    for r in table.orderBy("path", "line_no").collect():
        files[os.path.basename(r.path)].append(r.value)
    for name, values in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="\n") as f:
            f.write("\n".join(values) + "\n")
    lines = read_text_lines(spark, folder)
    from_files = sorted(map(tuple, tx.word_counts(lines).collect()))
    from_table = sorted(map(tuple, tx.word_counts(table).collect()))
    assert from_files == from_table
    numbered = {(os.path.basename(r.path), r.line_no): r.value for r in lines.collect()}
    assert numbered == {(os.path.basename(r.path), r.line_no): r.value for r in table.collect()}
