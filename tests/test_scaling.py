"""Tests for skew handling, size-based broadcast joins and query plan efficiency."""

import atexit
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from postlens.plans.catalogue import get_reports
from postlens.primitives.joins import measure_size, skew_safe_join
from postlens.primitives.ranking import with_row_number, with_running_total
from postlens.session import BROADCAST_BYTES, overridden
from postlens.sources.folders import (
    SHARED_FOLDER_SETTING,
    new_run_folder,
    get_shared_folder,
)
from tests.builders import at, create_dataframe, collect_tuples
from tests.comparison import assert_same_rows

FIXED_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def max_partition_fraction(df):
    sizes = [
        size for _, size in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_safe_join_matches_standard_join(spark, either_strategy, how):
    df = spark.range(0, 200, 1, 4).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 9, 3)) AS key"
    )
    lookup_df = spark.range(10).selectExpr("id % 5 AS key", "id AS detail")
    assert_same_rows(
        skew_safe_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_skew_safe_join_distributes_duplicate_hot_key_rows(spark, as_if_huge):
    df = spark.range(0, 3000, 1, 30).selectExpr("IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS detail")
    with overridden(spark, FIXED_PARTITIONS_CONF):
        assert max_partition_fraction(df.join(lookup_df, "key")) > 0.5
        assert max_partition_fraction(skew_safe_join(df, lookup_df, ["key"])) < 0.2


def test_size_is_measured_in_bytes_not_rows(spark):
    with overridden(spark, {BROADCAST_BYTES.key: 10_000}):
        assert measure_size(spark.range(100)).small
        assert not measure_size(
            spark.range(2).selectExpr("repeat('x', 9000)").toDF("text")
        ).small
        assert not measure_size(
            spark.range(2).selectExpr("sequence(id, 9000) AS items")
        ).small


def test_row_number_distributes_skewed_group_across_partitions(spark):
    df = spark.range(4000).selectExpr("IF(id < 3900, 'huge', string(id)) AS kind", "id")
    with overridden(spark, FIXED_PARTITIONS_CONF):
        numbered_df = with_row_number(df, ["kind"], [desc("id")], "place")
        assert max_partition_fraction(numbered_df) < 0.2
        assert (
            numbered_df.filter("place = IF(kind = 'huge', 3900 - id, 1)").count()
            == 4000
        )


def test_running_totals_accumulate_across_days(spark):
    rows = [
        (at(hours * 3600), 2**power) for power, hours in enumerate([0, 0.5, 1, 2, 100])
    ]
    totals_df = with_running_total(
        create_dataframe(spark, rows, "time timestamp, n bigint"), "time", "n", "total"
    )
    assert collect_tuples(totals_df.orderBy("time"), "total") == [
        (1,),
        (3,),
        (7,),
        (15,),
        (31,),
    ]


@pytest.mark.parametrize(
    "name", ["fact_table", "scored_posts", "filtered_polarity", "filter_topics"]
)
def test_text_is_parsed_and_cleaned_once_without_a_shuffle(
    spark, small_tables, plan_of, name
):
    plan = plan_of(get_reports()[name](spark, small_tables))
    assert not re.search("Exchange|Python|Join", plan)
    assert plan.count("parseJson") <= 1
    assert plan.count("^rt ") <= 1


@pytest.mark.parametrize(
    "name", ["word_post_counts", "rising_hashtags", "most_retweeted"]
)
def test_rankings_apply_group_limit_before_shuffle(spark, small_tables, plan_of, name):
    plan = plan_of(get_reports()[name](spark, small_tables))
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


def test_offset_range_filter_is_pushed_down(spark, small_tables, plan_of):
    plan = plan_of(get_reports()["read_offset_range"](spark, small_tables), "formatted")
    filters = re.search("PushedFilters: (.*)", plan)[1]
    assert (
        "EqualTo(partition_no,0)" in filters
        and "LessThanOrEqual(msg_offset,99)" in filters
    )
    assert "msg_key" not in re.search("ReadSchema: (.*)", plan)[1]


def test_run_folders_are_unique_and_under_shared_folder(spark):
    first = new_run_folder(spark, "job")
    second = new_run_folder(spark, "job")
    assert first != second and first.startswith(spark.conf.get(SHARED_FOLDER_SETTING))


def test_shared_folder_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_only_auto_created_folder_is_removed_at_exit(tmp_path, monkeypatch):
    exit_handlers, folders = [], [None]
    monkeypatch.setattr(atexit, "register", exit_handlers.append)
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    get_shared_folder(
        SimpleNamespace(conf={SHARED_FOLDER_SETTING: tmp_path}, sparkContext=context)
    )
    assert not exit_handlers

    temp_folder = Path(
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    )
    (temp_folder / "table").touch()
    exit_handlers.pop()()
    assert tmp_path.exists() and not temp_folder.exists()


def test_skew_safe_join_distributes_hot_key_from_single_partition(spark, as_if_huge):
    df = spark.range(0, 3000, 1, 2).selectExpr("IF(id < 1500, 0, id) AS key", "id")
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS detail")
    with overridden(spark, FIXED_PARTITIONS_CONF):
        assert max_partition_fraction(skew_safe_join(df, lookup_df, ["key"])) < 0.2
