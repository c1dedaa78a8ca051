"""Feature engineering for breach reports. Reports with a null victim count are the unlabelled rows to forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.times import parse_date
from tidewater.ml.encoding import LabelEncoder
from tidewater.ml.features import add_date_features
from tidewater.ml.scaling import Scaler

KEY = "row_id"
LABEL = "count_victims"
DATE = "breach_month_end_date"
CALENDAR_FEATURES = ["month", "year"]
CATEGORICAL_FEATURES = ["sector", "region"]
ENCODED_FEATURES = [*CALENDAR_FEATURES, "sector_code"]


def filter_labelled(reports: DataFrame) -> DataFrame:
    """Return the reports that have a victim count."""
    return reports.filter(f"{LABEL} IS NOT NULL")


def filter_unlabelled(reports: DataFrame) -> DataFrame:
    """Return the reports whose victim count is null."""
    return reports.filter(f"{LABEL} IS NULL")


def dated(reports: DataFrame) -> DataFrame:
    """Return the reports with a valid date, adding `month` and `year`. Supports streaming DataFrames."""
    return add_date_features(reports, DATE).filter("month IS NOT NULL")


def undated(reports: DataFrame) -> DataFrame:
    """Return the reports with a missing or unparseable date, which `dated` filters out."""
    return reports.filter(parse_date(F.col(DATE)).isNull())


def encode_sector(reports: DataFrame, encoder: LabelEncoder) -> DataFrame:
    """Add `sector_code` by label-encoding `sector` with a fitted encoder."""
    return encoder.encode(reports, "sector", "sector_code")


def with_scaled_features(reports: DataFrame, is_training: str) -> DataFrame:
    """Min-max scale month, year and sector code of dated reports, fitting on rows matching a SQL predicate."""
    encoded = encode_sector(
        reports, LabelEncoder.fit(reports.filter(is_training), "sector")
    )
    return Scaler.min_max(encoded.filter(is_training), ENCODED_FEATURES).transform(
        encoded
    )
