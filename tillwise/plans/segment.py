"""Customer segmentation jobs: model training, persistence, scoring and exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from tillwise import schemas
from tillwise.errors import NotEnoughDataError
from tillwise.operators import (
    customer_history,
    kmeans,
    segment_fitting,
    segment_reports,
)
from tillwise.operators.filters import find_unmatched_filters
from tillwise.operators.frames import create_local_df
from tillwise.operators.rfm import rfm_metrics
from tillwise.operators.segments import Buyers
from tillwise.plans.outputs import OutputPaths
from tillwise.plans.reporting import logger, set_aside, warn_if_not_empty
from tillwise.session import run_concurrently
from tillwise.sources.csv_tables import save_csv
from tillwise.sources.models import load_model, save_model
from tillwise.sources.tables import save_table
from tillwise.store import Store
from tillwise.workspace import materialize

MODEL_FOLDER = "segment_model"


@dataclass(frozen=True)
class SegmentReport:
    """Result of a `segment_customers` run.

    Attributes:
        summary: Customer count and mean RFM metrics per segment.
        set_aside: Number of customers who cannot be scored because their spend is -1 or less.
        refusal: Reason no model was fitted, or None on success. If set, the saved result is empty.
    """

    summary: list[Row]
    set_aside: int
    refusal: str | None


def segment_customers(
    store: Store, outputs: OutputPaths, seed: int = kmeans.SEED
) -> SegmentReport:
    """Cluster the buyers into four named segments and save each customer's segment."""
    return save_segments(Buyers.of(store), outputs, seed)


def save_segments(
    buyers: Buyers, outputs: OutputPaths, seed: int = kmeans.SEED
) -> SegmentReport:
    """Fit and save segments like `segment_customers`, using precomputed `Buyers`.

    If there is too little data to fit, the previous result is still replaced because it is stale.
    """
    (segments, failure_reason), unscored_count = run_concurrently(
        outputs.spark,
        lambda: _try_fit_segments(buyers, seed),
        lambda: set_aside(
            buyers.set_aside,
            outputs.path("unscored_customers"),
            "Customers who spent -1 or less",
        ),
    )
    folder, summary = run_concurrently(
        outputs.spark,
        lambda: outputs.segments.replace(segments),
        lambda: segment_reports.segment_summary(segments).collect(),
    )
    logger.info(
        "Wrote %d customers to %s", sum(row.customers for row in summary), folder
    )
    for row in summary:
        logger.info(
            "%(segment)s: %(customers)d customers, mean recency %(avg_recency_days)s days, "
            "%(avg_frequency)s orders, spend %(avg_monetary)s",
            row.asDict(),
        )
    return SegmentReport(summary, unscored_count, failure_reason)


def train_model(
    store: Store, outputs: OutputPaths, seed: int = kmeans.SEED
) -> DataFrame:
    """Run ten k-means restarts, save the best model for `score_customers`, and return all results.

    If there is too little data to fit, the result is empty. The previous model is still replaced,
    so subsequent scoring fails too.
    """
    buyers = Buyers.of(store)
    restarts = materialize(segment_fitting.compare_restarts(buyers, seed))
    try:
        model = segment_fitting.build_segment_model(buyers, restarts)
    except NotEnoughDataError as error:
        logger.warning("No segment model: %s", error)
        model = None
    save_model(store.spark, model, outputs.path(MODEL_FOLDER))
    return restarts


def score_customers(store: Store, outputs: OutputPaths) -> DataFrame:
    """Assign current buyers to segments using the saved model and its training-time scaling."""
    return load_model(store.spark, outputs.path(MODEL_FOLDER)).assign(
        rfm_metrics(store)
    )


def segment_filters(store: Store, filters: DataFrame) -> DataFrame:
    """Segment customers within each saved filter, and warn about filters with too few customers."""
    segments = segment_fitting.segment_within_filters(store, filters)
    warn_if_not_empty(
        find_unmatched_filters(segments, filters), "Filters with too few customers"
    )
    return segments


def write_win_back_list(
    store: Store, segments: DataFrame, outputs: OutputPaths
) -> DataFrame:
    """Write the mailing list of contactable At Risk customers to CSV and read it back."""
    return save_csv(
        segment_reports.win_back_list(store, segments), outputs.path("win_back_list")
    )


def backfill_snapshots(store: Store, outputs: OutputPaths) -> DataFrame:
    """Write quarter-end RFM snapshots for every customer and read them back."""
    snapshots = customer_history.rfm_snapshots(store)
    return save_table(snapshots, outputs.path("rfm_snapshots"), dated_by="as_of")


def _try_fit_segments(buyers: Buyers, seed: int) -> tuple[DataFrame, str | None]:
    """Return (segments, None), or (empty DataFrame, reason) if there is too little data to fit."""
    try:
        return segment_fitting.fit_model(buyers, seed).assign(buyers.scored), None
    except NotEnoughDataError as error:
        logger.warning("No customer segments: %s", error)
        return create_local_df(
            buyers.scored.sparkSession, [], schemas.CUSTOMER_SEGMENTS
        ), str(error)
