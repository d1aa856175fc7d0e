"""Read the raw source tables with explicit schemas.

Each delivery is a Parquet table ``<source_dir>/<name>.parquet``. The declared
schema is passed to the reader, so a file that drifts fails loudly instead of
silently changing types, and Catalyst still prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import functions as tf

from tarmac import schemas


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table by name with its declared schema."""
    schema = schemas.SOURCES[name]
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(schema).parquet(path)


@dataclass
class Sources:
    """The raw tables of one delivery folder, read lazily on first use.

    Binding sources sets the session settings the results depend on (UTC
    session time zone; see ``tarmac.session.REQUIRED_CONF``).
    """

    spark: SparkSession
    source_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        from tarmac.session import apply_required_conf

        apply_required_conf(self.spark)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Sources":
        """Sources given as DataFrames (for example tables already loaded by
        another job), each cast to its declared schema."""
        view = cls(spark, "")
        for name, df in frames.items():
            schema = schemas.SOURCES[name]
            view._cache[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                            for f in schema.fields])
        return view

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def customer_groups(self) -> DataFrame:
        return self.table("customer_groups")

    @property
    def airplanes(self) -> DataFrame:
        return self.table("airplanes")

    @property
    def airplane_models(self) -> DataFrame:
        return self.table("airplane_models")

    @property
    def trips(self) -> DataFrame:
        return self.table("trips")

    @property
    def bookings(self) -> DataFrame:
        return self.table("bookings")

    @property
    def booking_sheet_rows(self) -> DataFrame:
        return self.table("booking_sheet_rows")

    @property
    def airplane_model_json(self) -> DataFrame:
        return self.table("airplane_model_json")

    def loaded_until(self, cutoff) -> "Sources":
        """A view of these sources holding only rows delivered at or before
        ``cutoff``: what an earlier run saw."""
        view = Sources(self.spark, self.source_dir)
        for name in ("customers", "customer_groups", "airplanes",
                     "airplane_models", "trips", "bookings"):
            view._cache[name] = self.table(name).filter(
                F.col("loaded_at") <= tf.instant(cutoff))
        return view
