"""Tests for query plan scalability: shuffle counts, column pruning, and skew handling."""

import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, lit, spark_partition_id, udf

from marketlake.operators import features
from marketlake.operators.blocks import (
    MAX_BROADCAST_ROWS_SETTING,
    POLLS,
    join_lookup_after_shuffle,
    join_lookup,
    repartition_into_blocks,
    has_block_column,
)
from marketlake.operators.cleaning import (
    COIN_DAY,
    clean_snapshots,
    clean_snapshots_in_blocks,
    priced_snapshots,
)
from marketlake.operators.enrichment import CandleMode, silver_rows
from marketlake.operators.relational import with_global_rank
from marketlake.operators.smoothing import compute_wilder_rsi
from marketlake.operators.timeline import (
    MAX_UNSPLIT_ROWS_SETTING,
    balance_timelines,
    select_every_nth_position,
)
from marketlake.plans.maintenance import compact
from marketlake.queries import gold, spikes
from marketlake.queries.inputs import read_market_history
from marketlake.sources.dataset import Dataset
from marketlake.sources.scratch import materialize
from marketlake.sources.table import BLOCK
from tests.support import (
    LARGE_SCALE_CONF,
    TINY_SLICES_CONF,
    at,
    create_df,
    market,
    quote,
    settings,
    snapshots,
    collect_sorted_tuples,
    writes_with,
)

ROWS = 60_000
SMALL_TASKS_CONF = {
    MAX_UNSPLIT_ROWS_SETTING: "2000",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def shuffled_columns(plan):
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def assert_candles_shuffled_separately(plan):
    snapshot_shuffles = [
        columns for columns in shuffled_columns(plan) if "current_price" in columns
    ]
    assert snapshot_shuffles and not any(
        columns & {"_matches", "close"} for columns in snapshot_shuffles
    )


def max_rows_per_task(df, column):
    partition_counts_df = df.groupBy(spark_partition_id()).agg(
        F.count(column).alias("rows")
    )
    return partition_counts_df.agg(F.max("rows")).first()[0]


def skewed_snapshots(spark, seconds_expr):
    """Build snapshots with a third of the rows on one coin. ``seconds_expr`` is SQL mapping ``id`` to epoch seconds."""
    return spark.range(ROWS).selectExpr(
        "if(id % 3 = 0, 'bitcoin', concat('coin-', id % 500)) AS coin_id",
        f"timestamp_micros(({seconds_expr}) * 1000000 + id) AS ingested_at",
        f"date_from_unix_date(CAST(({seconds_expr}) div 86400 AS int)) AS ingestion_date",
        "1D + id % 7 AS total_volume",
        "1D AS market_cap",
    )


@pytest.mark.parametrize(
    "seconds", ["id * 100", "id div 20"], ids=["over months", "within an hour"]
)
def test_skewed_coin_is_distributed_across_tasks(spark, seconds):
    with settings(SMALL_TASKS_CONF):
        features_df = features.add_features(
            skewed_snapshots(spark, seconds), features.volume_spike()
        )
        assert max_rows_per_task(features_df, "vol_spike_ratio") < ROWS / 12


@pytest.mark.parametrize("step", [1, 7])
def test_split_points_from_hourly_ranking_match_full_sort(step):
    position_counts = [
        ("long", i * 1000.5 - 9000, 30 if i == 20 else 1 + i % 3) for i in range(40)
    ]
    sorted_positions = [
        (series, position)
        for series, position, count in position_counts
        for _ in range(count)
    ]
    counts_df = create_df(
        "series string, position double, count bigint",
        [*position_counts, ("short", 0.0, 20)],
    )
    assert (
        collect_sorted_tuples(
            select_every_nth_position(counts_df, step, 20), "series", "position"
        )
        == sorted_positions[step::step]
    )


def test_tiny_slices_conf_splits_a_series_in_dirty_dataset(spark, dirty_dir):
    with settings(TINY_SLICES_CONF):
        assert features.coin_timeline(
            read_market_history(spark, dirty_dir)
        ).cuts.series == {("bitcoin",)}


def test_heavily_duplicated_snapshot_is_detected_and_deduplicated():
    bronze_df = market(
        *[quote("bitcoin", at(), volume=1.0)] * 300,
        quote("bitcoin", at(hours=1), volume=3.0),
    )
    with settings(TINY_SLICES_CONF):
        assert features.coin_timeline(bronze_df).cuts.has_pileup
        assert collect_sorted_tuples(
            features.build_snapshot_features(bronze_df, features.volume_spike()),
            "vol_spike_ratio",
        ) == [(1.0,), (1.5,)]
        assert (
            compute_wilder_rsi(priced_snapshots(bronze_df)).count()
            == clean_snapshots_in_blocks(bronze_df).count()
            == 2
        )


def test_skewed_date_is_distributed_across_blocks(spark):
    with settings(SMALL_TASKS_CONF):
        df = repartition_into_blocks(
            skewed_snapshots(spark, "if(id % 2 = 0, id, id * 100)")
        )
        assert (
            max_rows_per_task(features.add_dominance(df), "mcap_dominance_pct")
            < ROWS / 12
        )


def test_skewed_poll_is_not_forced_into_one_block(spark):
    with settings(SMALL_TASKS_CONF):
        assert not has_block_column(
            repartition_into_blocks(
                skewed_snapshots(spark, "if(id % 3 = 1, 0, id * 100)")
            )
        )


@pytest.mark.parametrize(
    "query",
    [
        gold.feature_volume_spike,
        gold.spike_ratio_lookbacks,
        gold.feature_dominance,
        spikes.spike_episodes,
    ],
)
def test_cleaning_and_windows_share_one_shuffle_and_prune_text_columns(
    spark, dirty_dir, plan_of, query
):
    plan = plan_of(query(spark, dirty_dir))
    assert count_shuffles(plan) == 1
    assert re.search(r"PushedFilters: .*current_price", plan)
    assert not re.search(r"ReadSchema: .*(name|image)", plan)
    assert "Python" not in plan


def test_lookup_is_broadcast_only_within_row_limit(plan_of):
    df = repartition_into_blocks(snapshots(quote("bitcoin", at())))
    lookup_df = create_df("coin_id string, rank int", [("bitcoin", 1), ("ethereum", 2)])
    for limit, is_broadcast in ((2, True), (1, False)):
        with settings(
            {
                MAX_BROADCAST_ROWS_SETTING: str(limit),
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        ):
            joined_df = join_lookup(df, lookup_df, ["coin_id"])
            assert (
                ("BroadcastHashJoin" in plan_of(joined_df))
                == has_block_column(joined_df)
                == is_broadcast
            )
            assert collect_sorted_tuples(joined_df, "rank") == [(1,)]


def test_global_rank_is_consecutive_across_range_partitions(spark):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_global_rank(spark.range(1000), [desc("id")], "place")
    assert collect_sorted_tuples(ranked_df, "place", "id") == [
        (rank, 1000 - rank) for rank in range(1, 1001)
    ]


@pytest.fixture
def huge_silver(spark, dirty_dir):
    """Yield silver rows with all candles, keeping the large-scale config active for the test."""
    dataset = Dataset(spark, dirty_dir)
    with settings(LARGE_SCALE_CONF):
        yield silver_rows(dataset.bronze(), dataset.pair_map(), CandleMode.ALL)


def test_silver_shuffles_snapshots_and_candles_separately(huge_silver, plan_of):
    assert_candles_shuffled_separately(plan_of(huge_silver))


def long_history(spark, num_rows):
    """Build one snapshot per second, with a sixth of the rows on one coin."""
    coin_expr = "if(id % 6 = 0, 'bitcoin', concat('coin-', id % 500)) AS coin_id"
    return spark.range(num_rows).selectExpr(
        coin_expr, "timestamp_seconds(id) AS ingested_at"
    )


def test_long_series_is_split_even_when_below_per_core_share(spark):
    splits = features.COINS.balanced_for(long_history(spark, 3_600_000)).cuts
    assert splits.series == {("bitcoin",)} and len(splits.positions) >= 3


def assert_no_extra_date_sort(df, plan_of):
    assert plan_of(df.sortWithinPartitions("ingestion_date")).count(
        ") Sort\n"
    ) == plan_of(df).count(") Sort\n")


def test_silver_write_needs_no_sort_after_candle_join(huge_silver, plan_of):
    assert_no_extra_date_sort(huge_silver, plan_of)


def test_block_count_scales_with_poll_count(spark):
    assert POLLS.balanced_for(long_history(spark, 9_000_000)).cuts.tasks >= 30


def test_short_series_are_not_coalesced_into_large_tasks(spark):
    with settings(
        {MAX_UNSPLIT_ROWS_SETTING: "8000", "spark.sql.shuffle.partitions": "200"}
    ):
        df = (
            long_history(spark, ROWS)
            .filter("coin_id != 'bitcoin'")
            .withColumn("total_volume", lit(1.0))
        )
        assert (
            max_rows_per_task(
                features.add_features(df, features.volume_spike()), "vol_spike_ratio"
            )
            < ROWS / 12
        )


def test_compaction_shuffles_rows_once(lake, plan_of):
    lake.silver.append(snapshots(quote("bitcoin", at())))
    with writes_with("current_price") as written_dfs:
        compact(lake.silver)
    assert (
        sum(
            "current_price" in columns
            for df in written_dfs
            for columns in shuffled_columns(plan_of(df))
        )
        == 1
    )


@pytest.mark.parametrize("rows", [3_000_000, 9_000_000])
def test_feature_task_count_scales_with_snapshot_count(spark, rows):
    assert (
        rows / features.COINS.balanced_for(long_history(spark, rows)).cuts.tasks
        <= 75_000
    )


def test_joined_rows_stay_clustered_by_key_when_candles_are_broadcastable(spark):
    snapshots_df = skewed_snapshots(spark, "id")
    candles_df = (
        snapshots_df.select(*COIN_DAY)
        .distinct()
        .withColumn("open_time", explode(lit([1, 2])))
    )
    with settings(SMALL_TASKS_CONF):
        poll_timeline = POLLS.balanced_for(snapshots_df)
        joined_df = join_lookup_after_shuffle(
            lambda df: repartition_into_blocks(df, poll_timeline),
            snapshots_df,
            candles_df,
            COIN_DAY,
            poll_timeline,
        )
        rows = joined_df.select(BLOCK, *COIN_DAY).collect()
    run_keys = [key for key, _ in groupby(rows)]
    assert len(rows) == 2 * ROWS and len(run_keys) == len(set(run_keys))


def test_snapshot_shuffle_excludes_intermediate_baseline_columns(plan_of):
    features_df = features.add_features(
        materialize(snapshots(quote("bitcoin", at()))), features.volume_spike()
    )
    (columns,) = shuffled_columns(plan_of(features_df))
    assert "total_volume" in columns and not any("baseline" in name for name in columns)


def test_cleaning_long_history_is_not_coalesced_into_large_tasks(spark):
    measures = dict.fromkeys(
        ["current_price", "price_change_percentage_24h", "circulating_supply"], lit(1.0)
    )
    bronze_df = skewed_snapshots(spark, "id * 100").withColumns(
        {"symbol": lit("btc"), **measures}
    )
    with settings(SMALL_TASKS_CONF):
        cleaned_df = clean_snapshots(
            bronze_df.union(bronze_df).withColumnRenamed("coin_id", "id")
        )
        assert (
            cleaned_df.count() == ROWS
            and max_rows_per_task(cleaned_df, "current_price") < ROWS / 24
        )


def test_timelines_share_count_and_sample_and_skip_both_when_sizes_are_known(spark):
    rows_read = spark.sparkContext.accumulator(0)
    df = skewed_snapshots(spark, "id * 100")
    counting_filter = udf(lambda _: rows_read.add(1) or True, "boolean")("coin_id")
    keys_df = df.filter(counting_filter).select("coin_id", "ingested_at")
    with settings(SMALL_TASKS_CONF):
        coin_timeline, poll_timeline = balance_timelines(keys_df, features.COINS, POLLS)
        (unsplit_timeline,) = balance_timelines(
            keys_df, features.COINS, total=ROWS, longest=100
        )
    assert rows_read.value == 2 * ROWS
    assert (
        coin_timeline.cuts.series == {("bitcoin",)}
        and not unsplit_timeline.is_cut
        and unsplit_timeline.cuts.tasks == coin_timeline.cuts.tasks
    )
    for timeline in (coin_timeline, poll_timeline):
        assert (
            max_rows_per_task(timeline.gather(timeline.with_slices(df)), "coin_id")
            < ROWS / 12
        )
