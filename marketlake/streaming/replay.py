"""Replay stored tables through a streaming job to backfill its tables or test it on real data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, rand, unix_date, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.times import utc_date
from marketlake.operators.relational import union_all
from marketlake.session import run_concurrently
from marketlake.sources import files
from marketlake.sources.scratch import create_scratch_folder
from marketlake.streaming.jobs import await_all

NUM_DELIVERIES = 3
# Maximum days between a row's poll and its simulated arrival, mirroring late data in the live feeds.
MAX_DELAY = 3


def replay(
    tables: Sequence[DataFrame],
    start_job: Callable[..., StreamingQuery | list[StreamingQuery]],
    num_deliveries: int = NUM_DELIVERIES,
    max_delay_days: int = MAX_DELAY,
) -> None:
    """Replay all rows, unchanged, through the job launched by ``start_job``, which receives one stream per table.

    Rows are split into deliveries by simulated arrival time. The job runs to completion once per
    delivery, so every delivery after the first restarts it from its checkpoint.
    """
    spark = tables[0].sparkSession
    poll_days_df = union_all(
        table.select(_poll_day(table).alias("day")) for table in tables
    )
    first_day, last_day = poll_days_df.agg(
        zeroifnull(F.min("day")), zeroifnull(F.max("day"))
    ).first()
    days_per_delivery = (last_day - first_day + max_delay_days + 1) / num_deliveries

    def stage_deliveries(table: DataFrame) -> tuple[str, str]:
        staging_path = f"{create_scratch_folder(spark, 'held')}/rows"
        arrival_offset = _poll_day(table) - first_day + rand(0) * max_delay_days
        deliveries_df = table.withColumn(
            "delivery", zeroifnull(floor(arrival_offset / days_per_delivery))
        )
        files.parquet_writer(deliveries_df).partitionBy("delivery").save(staging_path)
        return staging_path, create_scratch_folder(spark, "inbox")

    paths = run_concurrently(
        spark, *[partial(stage_deliveries, table) for table in tables]
    )
    streams = [
        spark.readStream.schema(table.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_path)
        for table, (_, input_path) in zip(tables, paths)
    ]
    for delivery_id in range(num_deliveries):
        for table, (staging_path, input_path) in zip(tables, paths):
            if files.exists(spark, f"{staging_path}/delivery={delivery_id}"):
                files.move(
                    spark,
                    f"{staging_path}/delivery={delivery_id}",
                    f"{input_path}/{delivery_id}",
                )
            elif delivery_id == 0:
                # An empty first delivery lets the job create its tables even if no rows ever arrive.
                table.filter("false").write.parquet(f"{input_path}/{delivery_id}")
        queries = start_job(*streams)
        await_all(queries if isinstance(queries, list) else [queries])


def _poll_day(table: DataFrame) -> Column:
    has_fetched_at = "fetched_at" in table.columns
    return unix_date(
        utc_date("fetched_at")
        if has_fetched_at
        else col("ingestion_date").try_cast("date")
    )
