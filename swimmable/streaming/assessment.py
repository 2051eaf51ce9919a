"""Streaming exceedance alerts, individual-sample assessments and geometric mean windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from swimmable.functions.geomean import LOG_TERMS
from swimmable.functions.results import is_analyte, is_finite, is_usable
from swimmable.functions.seasons import calendar_season, season_of, watershed_season
from swimmable.functions.sums import sum_columns
from swimmable.functions.verdicts import sample_limit
from swimmable.labels import PAIRING, PRIMARY, SECONDARY
from swimmable.operators import geometric_mean, individual_sample
from swimmable.operators.geometric_mean import DAY_KEY
from swimmable.operators.individual_sample import INSTANCE_KEY, aggregate_counts
from swimmable.operators.joins import lookup_join
from swimmable.operators.samples import get_cycle_samples, standard_site_type
from swimmable.rules import DEFAULT_RULES, Rules
from swimmable.sources.stored import KeyedTable, NumberedParts
from swimmable.sources.tables import SITES, STATION_UNITS, MonitoringTables
from swimmable.streaming.job import StreamJob, foreach_batch_idempotent
from swimmable.workspace import cached, materialize, new_folder

_PAIRING_SCHEMA = "au string, season string, site_type string, orw string"

ALERT_SCHEMA = (
    "measurement_id bigint, au string, station_id string, date_sampled date,"
    " result_value double, criterion double"
)
RATE_SCHEMA = f"{_PAIRING_SCHEMA}, n_sample bigint, n_exceed bigint, exceed_rate double, assessment string"
INSTANCE_SCHEMA = f"{_PAIRING_SCHEMA}, instance int, n_sample bigint, n_exceed bigint"
WINDOW_SCHEMA = (
    f"{_PAIRING_SCHEMA}, collection_date date,"
    " n_valid bigint, n_zero bigint, log_coarse double, log_fine double,"
    " n_window bigint, geomean double"
)


class ExceedanceAlerts(StreamJob):
    """Append one alert per assessment unit for each result above its single-sample limit.

    Each station's lowest limit per unit and season is precomputed, so the stream is stateless.
    """

    def process(self, stream_df: DataFrame) -> DataStreamWriter:
        rules, value = self.rules, F.col("result_value")
        lowest_limit = min(limit.value for limit in rules.sample_limits)
        candidates_df = stream_df.filter(
            is_analyte(rules) & is_usable(rules) & is_finite() & (value > lowest_limit)
        )
        with_season_df = candidates_df.dropna(subset="date_sampled").withColumn(
            "season", season_of("date_sampled", rules)
        )
        criteria_df = self._criteria()

        def append_alerts(batch_id: int, batch_df: DataFrame) -> None:
            joined_df = lookup_join(
                batch_df,
                criteria_df,
                ["station_id", "season"],
                spread_by=["measurement_id"],
            )
            alerts_df = joined_df.filter(value > F.col("criterion")).select(
                "measurement_id",
                "au",
                "station_id",
                "date_sampled",
                "result_value",
                "criterion",
            )
            self._alerts.write(batch_id, alerts_df)

        return foreach_batch_idempotent(with_season_df, self._alerts, append_alerts)

    def results(self) -> DataFrame:
        return self._alerts.read(range(self._alerts.latest() + 1)).drop("batch")

    @property
    def _alerts(self) -> NumberedParts:
        return NumberedParts(self.folder / "alerts", "batch", ALERT_SCHEMA)

    def _criteria(self) -> DataFrame:
        return materialize(
            self.static(SITES)
            .select("station_id", standard_site_type("station_type").alias("site_type"))
            .distinct()
            .join(self.static(STATION_UNITS), "station_id")
            .withColumn("season", F.explode(F.lit([PRIMARY, SECONDARY])))
            .withColumn("season", watershed_season(self.rules))
            .groupBy("station_id", calendar_season().alias("season"), "au")
            .agg(F.min(sample_limit(self.rules)).alias("criterion"))
        )


class LiveRates(StreamJob):
    """Incrementally update each pairing's individual-sample counts and verdict.

    Sample and exceedance counts are also stored per season instance, so an instance with too few
    samples is retained and included as soon as it reaches the minimum sample count.
    """

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.folder / "verdicts", RATE_SCHEMA, PAIRING)

    def process(self, stream_df: DataFrame) -> DataStreamWriter:
        rules = self.rules
        sites_df = self.static(SITES)
        units_df = self.static(STATION_UNITS)
        instance_table = KeyedTable(
            self.folder / "instances", INSTANCE_SCHEMA, INSTANCE_KEY
        )

        def upsert_batch(version: int, batch_df: DataFrame) -> None:
            samples_df = get_cycle_samples(
                MonitoringTables(batch_df, sites_df, units_df), rules
            )
            new_df = materialize(
                aggregate_counts(
                    individual_sample.classify(samples_df, rules), INSTANCE_KEY
                )
            )
            existing_df = instance_table.read(
                version - 1, matching=new_df.select(*PAIRING)
            )
            counts_df = aggregate_counts(new_df.unionByName(existing_df), INSTANCE_KEY)
            instance_table.upsert(version, counts_df)
            self.table.upsert(version, individual_sample.summarize(counts_df, rules))

        return foreach_batch_idempotent(stream_df, self.table.versions, upsert_batch)

    def results(self) -> DataFrame:
        return self.table.read()


class LiveWindows(StreamJob):
    """Incrementally update rolling geometric means for lakes and outstanding resource waters.

    The table has one row per pairing and sampling day, with the daily sums and the window ending
    on that day. A batch rewrites only the windows it affects, and late data is never dropped.
    """

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.folder / "windows", WINDOW_SCHEMA, DAY_KEY)

    def process(self, stream_df: DataFrame) -> DataStreamWriter:
        sites_df = self.static(SITES)
        units_df = self.static(STATION_UNITS)

        def upsert_batch(version: int, batch_df: DataFrame) -> None:
            samples_df = get_cycle_samples(
                MonitoringTables(batch_df, sites_df, units_df), self.rules
            )
            with cached(
                geometric_mean.aggregate_daily_totals(samples_df).drop("n_day")
            ) as new_df:
                existing_df = self.table.read(
                    version - 1, matching=new_df.select(*PAIRING)
                )
                self.table.upsert(version, self._revised_windows(existing_df, new_df))

        return foreach_batch_idempotent(stream_df, self.table.versions, upsert_batch)

    def results(self) -> DataFrame:
        return geometric_mean.list_valid_windows(self.table.read(), self.rules)

    def _revised_windows(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Recompute the windows that include a day in ``new_df``, using a single sort.

        A day may appear in both inputs. The range frames are date-based and so sum both rows,
        whereas pre-aggregating or a second pass would buffer all of a task's daily rows again.
        """
        daily_df = new_df.withColumn("arrived", F.lit(True)).unionByName(
            existing_df.select(*new_df.columns, F.lit(False).alias("arrived"))
        )
        same_day_window = geometric_mean.date_ordered_window().rangeBetween(0, 0)
        windows_df = geometric_mean.with_windows(
            daily_df,
            self.rules,
            revised=F.max("arrived").over(
                geometric_mean.trailing_days_window(self.rules)
            ),
            newest=F.col("arrived") == F.max("arrived").over(same_day_window),
            **{term: F.sum(term).over(same_day_window) for term in LOG_TERMS},
        )
        return windows_df.filter("revised AND newest").drop(
            "arrived", "revised", "newest"
        )


def stream_exceedance_alerts(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay the stored measurements as a stream, and return the exceedance alerts."""
    return ExceedanceAlerts(new_folder(spark, "alerts"), data_dir, rules).replay()


def stream_individual_sample_assessment(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay the stored measurements as a stream, and return the individual-sample verdicts."""
    return LiveRates(new_folder(spark, "live-rates"), data_dir, rules).replay()


def stream_geometric_mean_windows(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay the stored measurements as a stream, and return every valid window with its mean."""
    return LiveWindows(new_folder(spark, "live-windows"), data_dir, rules).replay()
