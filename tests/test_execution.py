"""Tests for the physical plan properties that scalability depends on."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from forgelens.cli import get_named_queries
from forgelens.graph.communities import developer_communities
from forgelens.ingest.quarantine import Quarantine
from forgelens.models.recommendations import join_popular_repos
from forgelens.operators.decode import check_lines
from forgelens.operators.joins import join_events, lookup_join
from forgelens.operators.normalize import valid_events
from forgelens.operators.ranking import rank_all
from forgelens.quality.loads import load_coverage
from forgelens.scratch import Scratch
from forgelens.sources.archive import read_days
from forgelens.sources.tables import archive_lines
from forgelens.warehouse.events import EventTable
from tests.support import to_multiset, event, create_df, settings, write_hourly_archive

QUERIES = get_named_queries()
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


def test_metric_uses_column_pruning_and_predicate_pushdown(spark, data_dir, final_plan):
    plan = final_plan(QUERIES["repo_more_than_ten_members"](spark, data_dir))
    assert "EqualTo(type,PushEvent)" in plan
    assert "ReadSchema: struct<type:string,actor_id:bigint,repo_id:bigint>" in plan


def test_filters_on_decoded_lines_do_not_reparse_json(spark, data_dir, final_plan):
    pushes_df = valid_events(check_lines(archive_lines(spark, data_dir))).filter(
        "type = 'PushEvent'"
    )
    filters = re.findall(r"Filter .*", final_plan(pushes_df.select("id")))
    assert filters and not any("from_json" in condition for condition in filters)


def test_oversized_file_is_repartitioned_and_preserves_line_numbers(
    spark, warehouse, archive, monkeypatch
):
    monkeypatch.setattr("forgelens.sources.archive._SMALL_FILE_BYTES", 0)
    write_hourly_archive(archive, "2024-01-31-0", event())
    write_hourly_archive(
        archive, "2024-01-31-1", *[event()] * 900, "a made-up bad line", *[event()] * 99
    )
    with settings(spark, NO_COALESCE), Scratch(spark) as scratch:
        lines_df = read_days(spark, archive, [date(2024, 1, 31)])
        assert (
            lines_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 200
        )
        Quarantine(warehouse).screen(lines_df, scratch)
    assert Quarantine(warehouse).rows().first()[:2] == ("2024-01-31-1.json.gz", 901)


def test_top_n_query_applies_partial_limit_before_shuffle(spark, data_dir, final_plan):
    plan = final_plan(QUERIES["top_committers_per_day"](spark, data_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("top_repos_per_month", 1),
        ("actor_activity_profile", 2),
        ("star_fork_pull_funnel", 2),
        ("load_coverage", 1),
        ("hourly_volume_anomalies", 1),
        ("rolling_active_devs", 1),
        ("weekly_developer_flow", 1),
    ],
)
def test_reused_aggregate_is_computed_once(spark, data_dir, final_plan, name, scans):
    with settings(spark, NO_BROADCAST):
        assert final_plan(QUERIES[name](spark, data_dir)).count("FileScan") == scans


def test_join_popular_repos_avoids_partition_skew(spark):
    homes_df = spark.range(0, 8_000, numPartitions=8).selectExpr(
        "if(id = 0, 9000, 12) AS depth"
    )
    with settings(spark, {**NO_BROADCAST, **NO_COALESCE}):
        joined_df = join_popular_repos(homes_df, spark.range(1, 20_000).toDF("place"))
        partition_counts = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_counts) == 9_000 + 7_999 * 12
        and max(partition_counts) < sum(partition_counts) / 4
    )


def test_join_popular_repos_distributes_single_partition_input_across_all_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    homes_df = spark.range(0, 100 * num_cores, numPartitions=1).selectExpr(
        "id AS home", "12 AS depth"
    )
    joined_df = join_popular_repos(homes_df, spark.range(1, 100).toDF("place"))
    partition_counts = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert partition_counts == [100 * 12] * num_cores


def test_community_detection_does_not_broadcast_graph(spark, final_plan, monkeypatch):
    plans, original_save = [], Scratch.save

    def explain_and_save(scratch, df):
        plans.append(final_plan(df))
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", explain_and_save)
    ring_events = [
        event(actor=actor_id, repo=(actor_id + offset) % 4 + 1)
        for actor_id in range(1, 5)
        for offset in (0, 1)
    ]
    communities_df = developer_communities(
        create_df(spark, ring_events), resolution=1e-3
    )
    assert to_multiset(communities_df.select("community_id", "community_devs")) == {
        (1, 4): 4
    }
    assert any("Join" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_lookup_join_splits_skewed_partition_when_plain_join_cannot(spark, final_plan):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    totals_df = skewed_df.groupBy("key").agg(F.sum("id").alias("total"))
    skew_join_conf = {
        **NO_BROADCAST,
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    max_share = F.max(F.col("id") / (F.col("total") + 1))
    with settings(spark, skew_join_conf):
        plain_join_df = skewed_df.join(totals_df, "key").groupBy("key").agg(max_share)
        lookup_join_df = (
            lookup_join(skewed_df, totals_df, ["key"]).groupBy("key").agg(max_share)
        )
        assert "skew=true" not in final_plan(plain_join_df)
        assert "skew=true" in final_plan(lookup_join_df)
        assert to_multiset(lookup_join_df) == to_multiset(plain_join_df)


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_join_events_salts_duplicate_keys_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, how
):
    events_df = spark.range(0, 6_000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, id, id % 3) AS key"
    )
    lookup_df = spark.range(0, 6_000, 2).selectExpr("id AS key", "-id AS value")
    monkeypatch.setattr("forgelens.operators.joins._BROADCAST_ROWS", 100)
    with settings(spark, {**NO_BROADCAST, **NO_COALESCE}):
        joined_df = join_events(events_df, lookup_df, ["key"], how)
        assert to_multiset(joined_df) == to_multiset(
            events_df.join(lookup_df, "key", how)
        )
        hot_keys_df = joined_df.withColumn("task", F.spark_partition_id()).filter(
            "key IN (1, 2)"
        )
        assert len({row.task for row in hot_keys_df.collect()}) > 4


def test_rank_all_assigns_consecutive_ranks_across_partitions(spark):
    values = random.Random(8).sample(range(10**6), 3_000)
    rows = [(max(value % 9 - 5, 0), value) for value in values]
    expected = [
        (key, value, rank)
        for key in range(4)
        for rank, value in enumerate(
            sorted((v for k, v in rows if k == key), reverse=True), 1
        )
    ]
    with settings(spark, NO_COALESCE), Scratch(spark) as scratch:
        input_df = spark.createDataFrame(rows, "key int, value int")
        assert to_multiset(
            rank_all(input_df, ["key"], [F.desc("value")], scratch)
        ) == to_multiset(expected)


def test_load_coverage_with_explicit_date_range_reads_no_data_columns(
    spark, warehouse, final_plan
):
    table = EventTable(warehouse)
    table.append(
        create_df(spark, [event("2024-01-30 10:00"), event("2024-01-31 10:00")])
    )
    coverage_df = load_coverage(table.read(), date(2024, 1, 31), date(2024, 2, 1))
    assert set(re.findall(r"ReadSchema: (\S+)", final_plan(coverage_df))) == {
        "struct<>"
    }
    assert to_multiset(coverage_df) == to_multiset(
        [(date(2024, 1, 31), 1, True), (date(2024, 2, 1), 0, False)]
    )
