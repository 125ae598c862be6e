"""Investor segmentation by k-means clustering on age, asset size and the share invested in funds."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.days import age_on
from fundlake.functions.numbers import clip
from fundlake.operators.clustering import fit_centres
from fundlake.plans.analytics.assets import customer_assets
from fundlake.plans.lakehouse.silver import Silver
from fundlake.runtime import literal_rows, materialize
from fundlake.sources.catalog import Namespace
from fundlake.sources.tables import Table

FEATURES = ("age", "log_asset", "etf_share")


def build_segment_features(silver: Silver) -> DataFrame:
    """Build features for the customers in the latest master snapshot, excluding those with a null age."""
    return (
        customer_assets(silver.on_latest_master_day())
        .select(
            "customer_id",
            age_on(F.col("bas_dd"), F.col("birth_year")).alias("age"),
            F.expr("log1p(greatest(total_asset, 0)) AS log_asset"),
            clip(F.try_divide("etf_eval_amt", "total_asset"), F.lit(0), F.lit(1)).alias(
                "etf_share"
            ),
        )
        .where("age IS NOT NULL")
    )


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]


@dataclass(frozen=True)
class SegmentModel:
    """Feature means and standard deviations, and the cluster centres in standardized units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, features: DataFrame, segments: int = 5, seed: int = 42
    ) -> "SegmentModel":
        """Fit k-means on features standardized to mean 0 and variance 1. A constant feature becomes 0."""
        means, stddevs = features.agg(
            F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
        ).first()
        points = features.select(
            F.array(*_standardize_features(means, stddevs)).alias("point")
        )
        return cls(
            means,
            stddevs,
            sorted(fit_centres(points, "point", segments, seed).tolist()),
        )

    @classmethod
    def load(cls, table: Table) -> "SegmentModel":
        """Load a model written by ``save``."""
        return cls(**table.read().first().asDict())

    def save(self, table: Table) -> None:
        """Save the model as one row, so that new customers can be assigned to the same segments."""
        schema = "means array<double>, deviations array<double>, centres array<array<double>>"
        table.overwrite(literal_rows(table.spark, [asdict(self)], schema))

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the ``segment_id`` of the nearest cluster centre."""
        point = _standardize_features(self.means, self.deviations)
        squared_distances = (
            sum((x - c) ** 2 for x, c in zip(point, centre)) for centre in self.centres
        )
        segment_id = F.expr(
            "int(array_position(_distances, array_min(_distances))) - 1 AS segment_id"
        )
        distances = F.array(*squared_distances).cast("array<double>")
        return features.withColumn("_distances", distances).select(
            *features.columns, segment_id
        )


def train_segments(namespace: Namespace, silver: Silver) -> DataFrame:
    """Fit a five-segment model, save it in the namespace, and return each customer's features and segment."""
    features = materialize(build_segment_features(silver))
    model = SegmentModel.fit(features)
    model.save(namespace.table("models", "investor_segments"))
    return model.assign(features)


def investor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers in the latest master snapshot into five investor segments."""
    return train_segments(
        Namespace.scratch(spark), Silver.from_landing(spark, data_dir)
    )
