"""Shape of the physical plans: no Python on lines, no shuffle of lines by sample, bounded broadcasts."""

import pytest

from mgtables.operators.joins import SPREAD_CONF, bounded_broadcast, spread_thin_scan
from mgtables.plans import combine


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["combined_ips", "combined_ssu", "malformed_summary_lines"])
def test_line_parsing_stays_in_the_jvm_and_lines_are_not_shuffled_by_key(spark, medium_dir, name):
    plan = physical_plan(getattr(combine, name)(spark, medium_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Lines meet the chosen files (or kind layouts) in a broadcast hash join; they are
    # never hash-partitioned by path or by sample.
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning(path" not in plan and "hashpartitioning(ref_code" not in plan


def test_bounded_broadcast_respects_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(100_000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in physical_plan(big.join(bounded_broadcast(small, max_rows=10), "k"))
        assert "BroadcastHashJoin" not in physical_plan(big.join(bounded_broadcast(small, max_rows=9), "k"))
        # A proven bound within the limit needs no count; one above it falls back to counting.
        assert "BroadcastHashJoin" in physical_plan(big.join(bounded_broadcast(small, max_rows=10, upper_bound=10), "k"))
        assert "BroadcastHashJoin" in physical_plan(big.join(bounded_broadcast(small, max_rows=10, upper_bound=99), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_only_thin_scans_and_only_if_asked(spark, tmp_path, request):
    cores = spark.sparkContext.defaultParallelism
    unset = spark.range(1000).coalesce(1)
    assert spread_thin_scan(unset) is unset
    spark.conf.set(SPREAD_CONF, "true")
    request.addfinalizer(lambda: spark.conf.unset(SPREAD_CONF))
    thin = str(tmp_path / "thin")
    spark.range(1000).coalesce(1).write.parquet(thin)
    spread = spread_thin_scan(spark.read.parquet(thin))
    assert spread.rdd.getNumPartitions() == cores
    wide = str(tmp_path / "wide")
    spark.range(1000).repartition(cores * 2).write.parquet(wide)
    df = spark.read.parquet(wide)
    assert spread_thin_scan(df) is df
