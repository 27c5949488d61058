"""Read the site's raw tables from a directory of Parquet datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.schemas import raw


@dataclass(frozen=True)
class Export:
    """A full export (``raw_*``) and its incremental feeds, each stored in ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def businesses(self) -> DataFrame:
        return self._read("raw_business", raw.BUSINESS)

    @property
    def users(self) -> DataFrame:
        return self._read("raw_user", raw.USER)

    @property
    def reviews(self) -> DataFrame:
        return self._read("raw_review", raw.REVIEW)

    @property
    def checkins(self) -> DataFrame:
        return self._read("raw_checkin", raw.CHECKIN)

    @property
    def tips(self) -> DataFrame:
        return self._read("raw_tip", raw.TIP)

    @property
    def business_updates(self) -> DataFrame:
        return self._read("business_updates", raw.BUSINESS_UPDATE)

    @property
    def user_updates(self) -> DataFrame:
        return self._read("user_updates", raw.USER_UPDATE)

    @property
    def review_updates(self) -> DataFrame:
        return self._read("review_updates", raw.REVIEW_UPDATE)

    @property
    def deletions(self) -> DataFrame:
        return self._read("deletions", raw.DELETION)

    @property
    def json_lines(self) -> DataFrame:
        return self._read("json_lines", raw.JSON_LINE)

    @property
    def tip_records(self) -> DataFrame:
        return self._read("tip_csv", raw.CSV_RECORD)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
