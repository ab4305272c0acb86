"""Test that a replayed slice is split into files so multiple tasks can read it."""

from pyspark.sql.functions import count_distinct, input_file_name

from linewise.folders import Folder
from linewise.sources.tables import table_path
from linewise.streaming.backfill import Backfill
from tests.compare import assert_rows, rows_of


def test_large_slice_is_partitioned_into_files_by_block(spark, tmp_path, monkeypatch):
    lines_df = spark.range(3000).selectExpr(
        "string(id % 300) AS log_id", "id DIV 300 AS seq"
    )
    lines_df.write.parquet(table_path(str(tmp_path), "shell_lines"))
    monkeypatch.setattr(Folder, "size", lambda _: 64 << 20)

    job = Backfill(spark, str(tmp_path), {"shell_lines": "seq"})
    pending_df = spark.read.parquet(job.outputs.path("replays/shell_lines/waiting"))
    with_file_df = pending_df.withColumn("file", input_file_name())
    n_files = count_distinct("file").alias("n_files")

    assert_rows(pending_df.select("log_id", "seq"), rows_of(lines_df))
    assert_rows(with_file_df.groupBy("slice").agg(n_files), [(0, 4), (1, 4)])
    assert (
        with_file_df.groupBy("slice", "log_id")
        .agg(n_files)
        .filter("n_files > 1")
        .isEmpty()
    )
