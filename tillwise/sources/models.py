"""Persist the segment model as one row per segment, with its centroid and scaler parameters."""

from pyspark.sql import SparkSession

from tillwise.errors import NotEnoughDataError
from tillwise.operators.frames import create_local_df
from tillwise.operators.scaling import Scaler
from tillwise.operators.segments import SegmentModel
from tillwise.schemas import INT, TEXT, VECTOR, schema
from tillwise.sources.tables import Table

_MODEL_SCHEMA = schema(
    cluster=INT, segment=TEXT, centroid=VECTOR, means=VECTOR, deviations=VECTOR
)


def save_model(spark: SparkSession, model: SegmentModel | None, folder: str) -> None:
    """Overwrite the model in the folder. Writes an empty table if ``model`` is None."""
    rows = [
        (cluster, segment, centroid, model.scaler.means, model.scaler.deviations)
        for cluster, (segment, centroid) in enumerate(
            model.centroids.items() if model else ()
        )
    ]
    Table(spark, folder, _MODEL_SCHEMA).replace(
        create_local_df(spark, rows, _MODEL_SCHEMA)
    )


def load_model(spark: SparkSession, folder: str) -> SegmentModel:
    """Load the model that was last saved in the folder."""
    rows = sorted(Table(spark, folder, _MODEL_SCHEMA).read().collect())
    if not rows:
        raise NotEnoughDataError(f"The last fit of the model in {folder} was refused")
    scaler = Scaler(tuple(rows[0].means), tuple(rows[0].deviations))
    return SegmentModel(scaler, {row.segment: tuple(row.centroid) for row in rows})
