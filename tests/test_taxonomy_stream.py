"""The streamed LSU and SSU tables equal the combined ones, however lines are ordered, split and interrupted."""

import pytest
from pyspark.sql import functions as F

from mgtables.plans import combine
from mgtables.streaming import taxonomy

from .compare import assert_same_rows


def combined(spark, folder):
    lsu, ssu = combine.combined_lsu(spark, folder), combine.combined_ssu(spark, folder)
    return lsu.select(F.lit("LSU"), *lsu.columns).collect() + ssu.select(F.lit("SSU"), *ssu.columns).collect()


def test_tables_equal_combined_ones(spark, small_dir):
    assert_same_rows(taxonomy.incremental_taxonomy_tables(spark, small_dir).collect(), combined(spark, small_dir))


@pytest.mark.parametrize("order", ["line_no DESC", "xxhash64(line_id)"])
def test_headers_may_come_last_and_the_stream_may_stop(spark, small_dir, tmp_path, order):
    lines = spark.read.parquet(f"{small_dir}/taxonomy_lines.parquet")
    source, out = str(tmp_path / "lines"), str(tmp_path / "out")
    numbered = lines.withColumn("n", F.expr(f"row_number() over (order by {order}, line_id)")).persist()
    steps, total = 4, numbered.count()
    files = taxonomy.chosen_taxonomy_files(spark, small_dir)
    for step in range(steps):  # each round is a new start from the checkpoint
        part = numbered.where((F.col("n") > total * step // steps) & (F.col("n") <= total * (step + 1) // steps)).drop("n")
        part.repartition(2).write.mode("append").parquet(source)
        query = taxonomy.start_incremental_taxonomy(spark, source, files, out, max_files_per_trigger=1)
        query.awaitTermination()
    assert_same_rows(taxonomy.read_incremental_taxonomy(spark, out).collect(), combined(spark, small_dir))
    chosen = {r.path for r in files.collect()}
    bad = [(r.path, r.line_no) for r in combine.malformed_taxonomy_lines(spark, small_dir).collect() if r.path in chosen]
    assert_same_rows(spark.read.parquet(f"{out}/quarantine").select("path", "line_no").collect(), bad)
    numbered.unpersist()
