"""Monthly county series and the window jobs that feed models and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.operators import clean, impute, series
from hazardlens.plans import inputs
from hazardlens.session import checkpoint_root
from hazardlens.sources import curate

MEASURES = curate.MEASURES
SERIES_COLUMNS = MEASURES + ["malaria_cases"]
TARGET = "malaria_cases"


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end climate means per county, empty inner months kept as NULL."""
    return series.resample_monthly(inputs.daily_climate(spark, data_dir), MEASURES)


def monthly_health(health: DataFrame) -> DataFrame:
    """Daily health summed to month ends per county."""
    return (health.groupBy("location_key", F.last_day("date").alias("date"))
            .agg(*[F.sum(c).alias(c) for c in ["cases", "deaths", "hospitalizations", "malaria_cases",
                                                "cholera_cases", "dengue_cases", "diarrheal_cases"]]))


def monthly_county_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly row per county with climate means and malaria and total case sums."""
    climate = resample_monthly(spark, data_dir)
    health = monthly_health(inputs.daily_health(spark, data_dir)).select("location_key", "date",
                                                                          "malaria_cases", "cases")
    return (climate.join(health, ["location_key", "date"], "full")
            .select("location_key", "date", *MEASURES, "malaria_cases", "cases"))


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = monthly_county_series(spark, data_dir).select("location_key", "date", *SERIES_COLUMNS)
    return series.interpolate_linear(monthly, SERIES_COLUMNS)


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled monthly county series every model and forecast job starts from."""
    return series.fill_forward_backward(interpolate_gaps(spark, data_dir), SERIES_COLUMNS)


def add_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.add_lags(fill_forward_backward(spark, data_dir), SERIES_COLUMNS)


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.lookback_windows(fill_forward_backward(spark, data_dir), MEASURES, TARGET, lookback=12)


def moving_average_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.moving_average(fill_forward_backward(spark, data_dir), TARGET, window=12)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.chronological_split(fill_forward_backward(spark, data_dir)).select("location_key", "date",
                                                                                      "split")


def seasonal_naive_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.seasonal_replay(fill_forward_backward(spark, data_dir), MEASURES, steps=12, period=12)


def zscore_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.zscore_filter(inputs.daily_climate(spark, data_dir), MEASURES, 3.0)


def align_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily climate and daily health fully outer-aligned on county and date."""
    climate = inputs.daily_climate(spark, data_dir).drop("n_stations")
    health = inputs.daily_health(spark, data_dir)
    return climate.join(health, ["location_key", "date"], "full").distinct().orderBy("date", "location_key")


def check_observation_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = clean.check_observations(inputs.raw(spark, data_dir, "climate_readings"), "climate_readings",
                                        "reading_id", key_cols=["station_id", "obs_date"])
    cases = clean.check_observations(inputs.raw(spark, data_dir, "case_reports"), "case_reports", "record_id",
                                     count_cols=["cases", "deaths", "hospitalizations"],
                                     id_rule="duplicate_record")
    return readings.unionByName(cases)


def knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier-filtered daily climate with missing measures filled from the five nearest rows."""
    return impute.knn_impute(zscore_outlier_filter(spark, data_dir).drop("n_stations"), MEASURES, k=5)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r between every pair of monthly measures on pairwise-complete county-months."""
    from hazardlens.operators import profile
    monthly = monthly_county_series(spark, data_dir)
    return profile.correlation_matrix(monthly, MEASURES + ["malaria_cases", "cases"])


def filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """``fill_forward_backward`` checkpointed once, for jobs that read the series several times."""
    checkpoint_root(spark)
    return fill_forward_backward(spark, data_dir).checkpoint(eager=True)
