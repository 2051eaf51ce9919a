"""Streaming jobs that track monitoring activity: weekly load counts and sampling campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from swimmable.functions.results import is_analyte, is_usable
from swimmable.rules import DEFAULT_RULES, Rules
from swimmable.sources.stored import KeyedTable
from swimmable.streaming.job import StreamJob, foreach_batch_idempotent
from swimmable.workspace import cached, materialize, new_folder

AGENCY_LETTERS = 3
LATE_AFTER_DAYS = 30
MAX_IDLE_DAYS = 30

WEEK_SCHEMA = (
    "week_start date, agency string,"
    " n_rows bigint, n_usable bigint, n_late bigint, n_undated bigint"
)
CAMPAIGN_SCHEMA = "station_id string, start_date date, end_date date, n_sample bigint"


class WeeklyLoads(StreamJob):
    """Count the rows each collecting agency loads per week, and how many arrive late."""

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.folder / "weeks", WEEK_SCHEMA, ["week_start", "agency"])

    def process(self, stream_df: DataFrame) -> DataStreamWriter:
        load_date = F.to_date("loaded_at")
        weekly_counts_df = stream_df.groupBy(
            F.date_sub(load_date, F.weekday(load_date)).alias("week_start"),
            F.upper(F.substring("station_id", 1, AGENCY_LETTERS)).alias("agency"),
        ).agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_analyte(self.rules) & is_usable(self.rules)).alias(
                "n_usable"
            ),
            F.count_if(F.datediff(load_date, "date_sampled") > LATE_AFTER_DAYS).alias(
                "n_late"
            ),
            F.count_if(F.isnull("date_sampled")).alias("n_undated"),
        )

        def upsert_batch(version: int, batch_df: DataFrame) -> None:
            # Materialize first: sorting reads its input twice, and Spark's state must update only once.
            self.table.upsert(version, materialize(batch_df))

        return foreach_batch_idempotent(
            weekly_counts_df, self.table.versions, upsert_batch
        )

    def results(self) -> DataFrame:
        return self.table.read()


class SamplingCampaigns(StreamJob):
    """Sessionize each station's sampling dates into campaigns with gaps of at most 30 days.

    Spark's session windows must either drop late rows or rewrite every session in each batch.
    This job merges each batch into the affected stations' campaigns and upserts only the changes.
    """

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.folder / "campaigns", CAMPAIGN_SCHEMA, ["station_id", "start_date"]
        )

    def process(self, stream_df: DataFrame) -> DataStreamWriter:
        samples_df = stream_df.filter(is_analyte(self.rules) & is_usable(self.rules))
        station_dates_df = samples_df.select("station_id", "date_sampled").dropna()
        return foreach_batch_idempotent(
            station_dates_df, self.table.versions, self._update
        )

    def results(self) -> DataFrame:
        return self.table.read()

    def _update(self, version: int, samples: DataFrame) -> None:
        daily_df = samples.groupBy(
            "station_id", F.col("date_sampled").alias("start_date")
        ).agg(
            F.max("date_sampled").alias("end_date"),
            F.count("*").alias("n_sample"),
            F.lit(False).alias("stored"),
        )
        stored_df = self.table.read(version - 1, matching=samples.select("station_id"))
        intervals_df = daily_df.unionByName(stored_df.withColumn("stored", F.lit(True)))
        with cached(
            _merge_date_intervals(intervals_df).filter("changed")
        ) as campaigns_df:
            superseded_starts = F.explode(
                F.array_remove("stored_starts", F.col("start_date"))
            )
            self.table.upsert(
                version,
                campaigns_df.drop("changed", "stored_starts"),
                deletions=campaigns_df.select(
                    "station_id", superseded_starts.alias("start_date")
                ),
            )


def _merge_date_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each station's date intervals that overlap or are at most ``MAX_IDLE_DAYS`` apart."""
    station_window = Window.partitionBy("station_id").orderBy("start_date", "stored")
    max_prior_end = F.max("end_date").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_campaign = F.datediff("start_date", max_prior_end) <= MAX_IDLE_DAYS
    is_stored = F.col("stored")
    return (
        intervals_df.withColumn("opens", F.when(is_same_campaign, 0).otherwise(1))
        .withColumn("campaign", F.sum("opens").over(station_window))
        .groupBy("station_id", "campaign")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("n_sample").alias("n_sample"),
            F.bool_or(~is_stored).alias("changed"),
            F.collect_list(F.when(is_stored, F.col("start_date"))).alias(
                "stored_starts"
            ),
        )
        .drop("campaign")
    )


def stream_weekly_load_monitor(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay the stored measurements as a stream, and return each agency's weekly load counts."""
    return WeeklyLoads(new_folder(spark, "weekly-loads"), data_dir, rules).replay()


def stream_sampling_campaigns(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay the stored measurements as a stream, and return every station's campaigns."""
    return SamplingCampaigns(new_folder(spark, "campaigns"), data_dir, rules).replay()
