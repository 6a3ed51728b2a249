"""Tests for reading input tables and storing derived tables."""

from __future__ import annotations

from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.samples import (
    DAY,
    MONTH,
    NEXT_DAY,
    timestamp_at,
    offset_day,
    create_df,
    make_reading,
)
from tests.stops import list_data_files, stopped_at
from wattledger import Days, Estate, session
from wattledger.sources import filesystem, store
from wattledger.sources.schemas import SchemaError

COUNTS_SCHEMA = "period date, n bigint"


def test_dataframes_are_cast_to_declared_schema(spark):
    string_fields = (
        "clustername string, servername string, type string, datacenter string"
    )
    servers_schema = f"Period timestamp, {string_fields}, locationname string, watts int, note string"
    cpu_schema = "ts timestamp_ntz, servername string, cpu_util int"
    estate = Estate(spark).with_tables(
        servers=create_df(
            spark,
            servers_schema,
            [(timestamp_at(1439), None, "a", "t", "d", "l", 800, "extra")],
        ),
        cpu_samples=create_df(
            spark, cpu_schema, [(datetime(2024, 4, 17, 0, 5), "a", 7)]
        ),
    )
    assert_rows_equal(estate["servers"], [(DAY, None, "a", "t", "d", "l", 800.0, None)])
    assert_rows_equal(estate["cpu_samples"], [(timestamp_at(5), "a", 7.0)])


def test_errors_name_invalid_tables_and_columns(spark):
    factors_df = create_df(spark, "country string, loc_m string", [])
    estate = Estate(spark).with_tables(factors=factors_df)
    with pytest.raises(
        SchemaError, match="loc_m is string, not double; factors.mar_m is missing"
    ):
        estate.check_schemas(["factors"])
    with pytest.raises(SchemaError, match="factors.mar_m is missing"):
        estate["factors"]
    with pytest.raises(KeyError, match="not input tables: factor"):
        estate.with_tables(factor=factors_df)


def test_stored_table_with_missing_column_raises_schema_error(spark, tmp_path):
    incomplete_df = create_df(spark, "readings", [make_reading(0, "a", 300)]).drop(
        "averageconsumedwatts"
    )
    incomplete_df.write.parquet(str(tmp_path / "readings.parquet"))
    estate = Estate(spark, str(tmp_path))
    for read in (estate.__getitem__, estate.stream):
        with pytest.raises(
            SchemaError, match="readings.averageconsumedwatts is missing"
        ):
            read("readings")


def test_empty_folder_is_read_as_empty_table(spark, tmp_path):
    (tmp_path / "vms.parquet").mkdir()
    assert_rows_equal(Estate(spark, str(tmp_path))["vms"].select("vm_name"), [])


def test_single_day_filter_reads_utilisation_for_whole_month(estate_of):
    rows = [
        (day, "a", 1)
        for day in (offset_day(-17), MONTH, offset_day(13), offset_day(14))
    ]
    assert_rows_equal(
        estate_of(utilisation=rows).during(Days.of([DAY]))["utilisation"], rows[1:3]
    )


def test_single_day_filter_skips_listing_later_partitions(spark, tmp_path):
    table_path = tmp_path / "vms.parquet"
    rows = [(day, "a", "vm", 2.0) for day in (offset_day(-1), DAY)]
    vms_df = create_df(spark, "vms", rows)
    vms_df.write.partitionBy("period").parquet(str(table_path))
    (table_path / f"period={offset_day(-2)}").mkdir()
    # Spark's partition discovery fails as soon as it lists partition folders of different depths.
    vms_df.drop("period").write.partitionBy("vm_name").parquet(
        f"{table_path}/period={NEXT_DAY}"
    )
    with pytest.raises(Exception, match="CONFLICTING_PARTITION_COLUMN_NAMES"):
        spark.read.parquet(str(table_path))

    estate = Estate(spark, str(tmp_path))
    assert_rows_equal(estate.during(Days.of([DAY]))["vms"], rows[1:])
    assert_rows_equal(estate.during(Days.of([offset_day(5)]))["vms"], [])


def test_monthly_table_reads_all_day_partitions_in_month(spark, tmp_path):
    rows = [
        (day, "a", 1.0)
        for day in (offset_day(-17), MONTH, offset_day(13), offset_day(14))
    ]
    writer = create_df(spark, "utilisation", rows).write.partitionBy("period")
    writer.parquet(str(tmp_path / "utilisation.parquet"))
    assert_rows_equal(
        Estate(spark, str(tmp_path), Days.of([DAY]))["utilisation"], rows[1:3]
    )


def test_null_partition_does_not_break_day_filter(spark, tmp_path):
    rows = [(day, "a", "vm", 2.0) for day in (DAY, NEXT_DAY, None)]
    create_df(spark, "vms", rows).write.partitionBy("period").parquet(
        str(tmp_path / "vms.parquet")
    )
    assert_rows_equal(Estate(spark, str(tmp_path), Days.of([DAY]))["vms"], rows[:1])


def test_replace_days_clears_days_without_rows_and_preserves_other_partitions(
    spark, output
):
    store.replace_days(
        create_df(spark, COUNTS_SCHEMA, [(offset_day(n), n) for n in range(3)]), output
    )
    untouched_files = list_data_files(output, str(offset_day(2)))
    updates_df = create_df(spark, COUNTS_SCHEMA, [(DAY, 7), (offset_day(2), 99)])
    for _ in range(2):
        assert_rows_equal(
            store.replace_days(updates_df, output, Days.between(DAY, NEXT_DAY)),
            [(DAY, 7)],
        )
    assert_rows_equal(spark.read.parquet(output), [(7, DAY), (2, offset_day(2))])
    assert list_data_files(output, str(offset_day(2))) == untouched_files


def test_append_batch_preserves_existing_rows(spark, output):
    for batch_id in (0, 1, 1):
        store.append_batch(
            create_df(spark, COUNTS_SCHEMA, [(DAY, batch_id)]), output, batch_id
        )
    assert_rows_equal(
        store.read_day_partitions(spark, output, COUNTS_SCHEMA), [(DAY, 0), (DAY, 1)]
    )


def add_one(stored):
    return stored.withColumn("n", col("n") + 1)


@pytest.fixture
def counts(spark, output):
    table = store.MergedTable(spark, output, COUNTS_SCHEMA)
    table.add_days(create_df(spark, COUNTS_SCHEMA, [(DAY, 1), (NEXT_DAY, 1)]))
    return table


@pytest.mark.parametrize(
    "where",
    [
        (filesystem, "touch", ".staged"),
        (store, "replace_days"),
        (filesystem, "touch", ".applied"),
    ],
    ids=["while-staging", "before-copying", "after-copying"],
)
def test_interrupted_merge_is_applied_exactly_once(counts, where):
    with stopped_at(*where):
        counts.merge("first", Days.of([DAY]), add_one)
    for _ in range(2):
        counts.merge("first", Days.of([DAY]), add_one)
    assert_rows_equal(counts.read(), [(DAY, 2), (NEXT_DAY, 1)])


def test_recover_restores_partition_lost_during_merge(spark, counts):
    with stopped_at(store, "replace_days"):
        counts.merge("first", Days.of([DAY]), add_one)
    store.replace_days(
        store.create_empty_df(spark, COUNTS_SCHEMA), counts.path, Days.of([DAY])
    )
    counts.recover()
    assert_rows_equal(counts.read(), [(DAY, 2), (NEXT_DAY, 1)])


def test_materialise_writes_to_configured_checkpoint_dir(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set(session.CHECKPOINT_DIR_KEY, str(tmp_path))
    materialised_df = session.materialise(new_session.range(3))
    assert materialised_df.count() == 3
    assert all(
        file.startswith(tmp_path.as_uri()) for file in materialised_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path):
    outer_path = session.create_scratch_folder(spark, "outer")
    with session.scratch_scope(spark):
        (inner_path,) = session.run_concurrently(
            spark, lambda: session.create_scratch_folder(spark, "inner")
        )
    filesystem.remove_temporary_folder(spark, str(tmp_path))
    still_exists = [
        filesystem.exists(spark, path)
        for path in (outer_path, inner_path, str(tmp_path))
    ]
    assert still_exists == [True, False, True]


def test_cluster_session_does_not_fall_back_to_local_folder():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_folder(cluster_session)


def test_user_config_overrides_are_preserved(spark):
    new_session, (overridden_key, *other_keys) = (
        spark.newSession(),
        session.RUNTIME_SETTINGS,
    )
    new_session.conf.set(overridden_key, "false")
    Estate(new_session)
    assert new_session.conf.get(overridden_key) == "false"
    assert all(
        new_session.conf.get(key) == session.RUNTIME_SETTINGS[key] for key in other_keys
    )
