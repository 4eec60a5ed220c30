"""Z-score standardization: subtract the mean and divide by the population standard deviation.

MLlib's scaler is not used because it divides by the sample standard deviation and cannot scale
within groups. Constant features get a z-score of 0.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    lit,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from tillwise.workspace import stage

# Maps each z-score column name to its feature expression.
Features = Mapping[str, Column]


@dataclass(frozen=True)
class Scaler:
    """Fitted population means and standard deviations, used to scale new rows consistently."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Features) -> "Scaler":
        """Compute each feature's mean and standard deviation over all rows."""
        means, stddevs = df.agg(*_moments(features)).first()
        return cls(tuple(means), tuple(stddevs))

    def transform(self, df: DataFrame, features: Features) -> DataFrame:
        """Add one z-score column per feature."""
        return _with_z_scores(df, features, self.means, self.deviations)


def standardize_within(
    df: DataFrame, features: Features, by: Sequence[str]
) -> DataFrame:
    """Add one z-score column per feature using per-group statistics. Reads the input twice."""
    moments = stage(df.groupBy(*by).agg(*_moments(features)))
    joined = df.join(moments, list(by))
    scored = _with_z_scores(joined, features, col("_means"), col("_deviations"))
    return scored.drop("_means", "_deviations")


def _moments(features: Features) -> list[Column]:
    # Rounding error can give a constant feature a nonzero stddev, so compare min and max instead.
    stddevs = [
        when(F.min(feature) < F.max(feature), stddev_pop(feature)).otherwise(0.0)
        for feature in features.values()
    ]
    means = [zeroifnull(avg(feature)) for feature in features.values()]
    return [array(*means).alias("_means"), array(*stddevs).alias("_deviations")]


def _with_z_scores(
    df: DataFrame,
    features: Features,
    means: Sequence[float] | Column,
    stddevs: Sequence[float] | Column,
) -> DataFrame:
    z_scores = {
        name: zeroifnull(try_divide(feature - means[index], lit(stddevs[index])))
        for index, (name, feature) in enumerate(features.items())
    }
    return df.withColumns(z_scores)
