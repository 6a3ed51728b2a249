"""Tests for query plans at cluster scale: scan pruning, shuffle limits and skew handling."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)

from tests.compare import assert_rows_equal, assert_tables_equal
from tests.history import recorded
from tests.rough_estate import generate_dirty_tables
from tests.samples import DAY, MONTH, build_estate, create_df, make_server
from wattledger import Days, Estate
from wattledger.functions.times import utc_day
from wattledger.jobs.calculation import recalibrate_emissions
from wattledger.operators import (
    allocation,
    overheads,
    quality,
    relational,
    telemetry,
    temporal,
)
from wattledger.operators.utilisation import attach_utilisation
from wattledger.plans import attribution, calculation, collection, learning
from wattledger.session import apply_defaults
from wattledger.sources.estate import read_table
from wattledger.sources.schemas import MEASURE_COLUMNS
from wattledger.sources.store import replace_days


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    apply_defaults(session)
    return session


@pytest.fixture(scope="module")
def estate(cluster, tmp_path_factory) -> Estate:
    return build_estate(
        cluster, tmp_path_factory.mktemp("scale"), **generate_dirty_tables(1)
    )


@pytest.fixture
def skewed(cluster) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return cluster.range(0, 90_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id")
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_readings_scan_pushes_down_date_filter_and_prunes_unused_columns(
    estate, plan_of
):
    plan = plan_of(
        telemetry.aggregate_daily_power(estate.during(Days.of([DAY]))["readings"])
    )
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
    assert "minconsumedwatts" not in plan and "partial_avg" in plan


def test_readings_partitioned_by_day_use_partition_pruning(
    cluster, estate, plan_of, output
):
    replace_days(estate["readings"].withColumn("period", utc_day("ts")), output)
    one_day_df = read_table(cluster, "readings", output, Days.of([DAY]))
    assert re.search(r"PartitionFilters: \[[^\]]*period", plan_of(one_day_df))
    assert_tables_equal(one_day_df, estate.during(Days.of([DAY]))["readings"])


def test_each_document_is_parsed_once_and_kind_filter_is_pushed_down(estate, plan_of):
    plan = plan_of(collection.poll_targets(estate))
    assert plan.count("parseJson") == 2 and "from_json" not in plan
    assert "EqualTo(kind,server_page)" in plan and "EqualTo(kind,device)" in plan


@pytest.mark.parametrize(
    ("build", "shuffles"),
    [
        (calculation.server_energy, 6),
        (calculation.vm_weights, 6),
        (attribution.rated_hosts, 3),
        (attribution.host_energy, 10),
        (learning.aligned_pairs, 2),
    ],
)
def test_core_plans_meet_shuffle_budget_without_cross_joins_or_python_udfs(
    estate, plan_of, build, shuffles
):
    plan = plan_of(build(estate))
    assert plan.count("Exchange hashpartitioning") <= shuffles
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_lookup_join_on_own_aggregate_splits_skewed_partition(skewed, plan_of):
    joined_df = relational.lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert joined_df.toArrow()["count"].to_pylist().count(30_000) == 30_000
    assert "skew=true" in plan_of(joined_df)


def test_one_to_many_join_splits_skewed_partition(cluster, skewed, plan_of):
    joined_df = relational.join_one_to_many(
        cluster.range(-5, 5).toDF("key"), skewed, ["key"]
    )
    assert joined_df.toArrow().num_rows == 30_000 + 9
    assert "skew=true" in plan_of(joined_df)


def test_only_hot_keys_are_sharded(skewed):
    shard_counts_df = skewed.withColumn(
        "shards", relational.compute_shard_count(skewed, col("key"))
    )
    assert_rows_equal(
        shard_counts_df.filter("shards > 1").select("key").distinct(), [(0,)]
    )


def test_repeat_rows_spreads_large_count_across_partitions(spark):
    counts_df = create_df(
        spark, "name string, times bigint", [("hot", 400_001), ("one", 1), ("none", 0)]
    )
    repeated_df = relational.repeat_rows(counts_df, "times")
    assert_rows_equal(
        repeated_df.groupBy("name").count(), [("hot", 400_001), ("one", 1)]
    )
    num_partitions = (
        repeated_df.filter("name = 'hot'")
        .select(spark_partition_id())
        .distinct()
        .count()
    )
    assert num_partitions >= min(2, spark.sparkContext.defaultParallelism)


POOLS_SCHEMA = """
    period date, datacenter string, type string, locationname string, group_mwh double,
    it_pool_mwh double, building_pool_mwh double"""


@pytest.mark.parametrize(
    ("join", "table", "row"),
    [
        (allocation.attach_cluster, "servers", make_server("a")),
        (
            partial(attach_utilisation, name="servername"),
            "utilisation",
            (MONTH, "a", 5),
        ),
        (
            overheads.allocate_overheads,
            POOLS_SCHEMA,
            (DAY, "north", "compute", "Norland", 1, 1, 1),
        ),
    ],
    ids=["servers", "utilisation", "pools"],
)
def test_right_side_duplicates_fan_out_without_being_shuffled(
    cluster, join, table, row
):
    schema = "period date, servername string, datacenter string, type string, energy_mwh double"
    left_df = create_df(
        cluster, schema, [(DAY, "a", "north", "compute", 1), (DAY, "b", None, None, 1)]
    )
    left_df = left_df.drop("type") if table == "servers" else left_df
    with recorded(cluster) as history:
        assert (
            join(left_df, create_df(cluster, table, [row] * 25_000)).toArrow().num_rows
            == 25_001
        )
    assert max(history.shuffled_rows) < 100


@pytest.mark.parametrize("repeats", [0, 50_000])
def test_as_of_join_shuffles_each_sample_once_and_preaggregates_hot_timestamps(
    cluster, repeats
):
    def create_series_df(
        row_count: int, servername_expr: str, *column_exprs: str
    ) -> DataFrame:
        return cluster.range(row_count).selectExpr(
            f"string({servername_expr}) AS servername", *column_exprs
        )

    sample_ts_expr = "timestamp_seconds(60) AS sample_ts"
    power_df = create_series_df(
        2000, "id", "timestamp_seconds(60) AS ts", "100d AS watts"
    )
    load_df = create_series_df(
        4000, "id % 2000", sample_ts_expr, "double(id DIV 2000) AS cpu_util"
    )
    load_df = load_df.union(
        create_series_df(repeats, "0", sample_ts_expr, "double(id % 50) AS cpu_util")
    )
    with recorded(cluster) as history:
        pairs = temporal.as_of_join(power_df, load_df).toArrow()
    assert sorted(pairs["cpu_util"].to_pylist()) == [1] * 1999 + [49 if repeats else 1]
    assert sum(history.shuffled_rows) < 7000


@pytest.fixture
def stored_curve(cluster, tmp_path) -> str:
    curve_rows = [("compute", bound, bound / 200) for bound in range(5, 100, 10)]
    path = str(tmp_path / "curve")
    create_df(
        cluster, "type string, upper_bound int, learned_pf double", curve_rows
    ).write.parquet(path)
    return path


def test_recalibration_joins_vms_in_a_single_pass(
    cluster, stored_curve, tmp_path, output
):
    vms = [(DAY, f"h{i % 10}", f"v{i}", 2) for i in range(2000)]
    servers = [make_server(f"h{i}", cluster="c") for i in range(10)]
    estate = build_estate(cluster, tmp_path / "estate", servers=servers, vms=vms)
    with recorded(cluster) as history:
        comparison_df = recalibrate_emissions(estate, output, stored_curve)
    assert comparison_df.count() == len(vms)
    assert sum(history.shuffled_rows) < 7 * len(vms)


def test_single_pass_recalibration_matches_separate_runs_per_curve(
    cluster, estate, stored_curve, output
):
    learned_curve_df = cluster.read.parquet(stored_curve)
    comparison_df = recalibrate_emissions(estate, output, stored_curve)
    assert not comparison_df.filter("energy_mwh != standard_energy_mwh").isEmpty()

    group_cols = ["period", "datacenter", "servername", "vm_name"]
    metric_cols = ["energy_mwh", "total_mwh", "location_tco2e", "market_tco2e"]
    for prefix, curve_df in (("", learned_curve_df), ("standard_", None)):
        sums = (F.sum(name).alias(prefix + name) for name in metric_cols)
        expected_df = (
            calculation.workload_emissions(estate, curve_df)
            .groupBy(*group_cols)
            .agg(*sums)
        )
        assert_tables_equal(comparison_df.select(*expected_df.columns), expected_df)


def test_quality_checks_shuffle_readings_once_and_shard_hot_keys(skewed):
    measures = (lit(1.0).alias(name) for name in MEASURE_COLUMNS)
    readings_df = skewed.select(
        timestamp_seconds("key").alias("ts"), lit("a").alias("servername"), *measures
    )
    with recorded(skewed.sparkSession) as validation_history:
        valid, rejected = (
            df.toArrow() for df in quality.validate_readings(readings_df)
        )
    with recorded(skewed.sparkSession) as violations_history:
        violations_df = quality.offending_rows("readings", readings_df).select(
            "reason", "row_count"
        )
        assert_rows_equal(violations_df, [("copy", 29_999)])
    assert (len(valid), len(rejected)) == (60_001, 29_999)
    for history in (validation_history, violations_history):
        *other_shuffles, largest_shuffle = sorted(history.shuffled_rows)
        assert largest_shuffle == 90_000 and 1 < sum(other_shuffles) < 1000
