"""Registry of the reports that run on a stored lakehouse, keyed by report name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fundlake.plans.analytics import (
    assets,
    estimates,
    history,
    market,
    popularity,
    suitability,
    valuation,
)
from fundlake.plans.lakehouse import quality
from fundlake.plans.lakehouse.layers import Lakehouse
from fundlake.plans.lakehouse.load_log import LoadLog
from fundlake.plans.lakehouse.loads import row_counts
from fundlake.plans.models import grades, recommender, segments
from fundlake.plans.operations import reports


def _read_load_log(lakehouse: Lakehouse) -> DataFrame:
    return LoadLog(lakehouse.namespace).table.read()


REPORTS: dict[str, Callable[[Lakehouse], DataFrame]] = {
    "most-held": lambda lakehouse: popularity.most_held(
        lakehouse.spark, lakehouse.namespace.schema("gold")
    ),
    "holding-weights": lambda lakehouse: popularity.holding_weights(lakehouse.silver()),
    "segment-favourites": lambda lakehouse: popularity.segment_favourites(
        lakehouse.silver()
    ),
    "suggestions": lambda lakehouse: popularity.suggestions(lakehouse.silver()),
    "held-together": lambda lakehouse: popularity.held_together(lakehouse.silver()),
    "holder-estimates": lambda lakehouse: estimates.holder_estimates(
        lakehouse.silver().holdings
    ),
    "asset-composition": lambda lakehouse: assets.composition(lakehouse.silver()),
    "asset-distribution": lambda lakehouse: assets.distribution(lakehouse.silver()),
    "investment-by-risk": lambda lakehouse: assets.investment_by_risk(
        lakehouse.silver()
    ),
    "tendency-by-age": lambda lakehouse: assets.tendency_by_age(lakehouse.silver()),
    "cash-quantiles": lambda lakehouse: estimates.cash_quantiles(
        lakehouse.silver().cash
    ),
    "daily-values": lambda lakehouse: valuation.daily_values(lakehouse.silver()),
    "monthly-performance": lambda lakehouse: valuation.monthly_performance(
        lakehouse.silver()
    ),
    "portfolio-summary": lambda lakehouse: valuation.refresh_portfolio_summary(
        lakehouse.namespace, lakehouse.silver()
    ),
    "position-changes": lambda lakehouse: history.position_changes(
        lakehouse.silver().holdings
    ),
    "grade-migration": lambda lakehouse: history.grade_migration(
        lakehouse.silver().customers
    ),
    "prices": lambda lakehouse: market.price_summary(lakehouse.silver()),
    "stability": lambda lakehouse: market.stability(lakehouse.silver()),
    "index-tracking": lambda lakehouse: market.index_tracking(lakehouse.silver()),
    "suitability": lambda lakehouse: suitability.suitability(lakehouse.silver()),
    "segments": lambda lakehouse: segments.train_segments(
        lakehouse.namespace, lakehouse.silver()
    ),
    "recommendations": lambda lakehouse: recommender.recommend(
        popularity.holders(lakehouse.silver().holdings)
    ),
    "predicted-grades": lambda lakehouse: grades.predict_latest_grades(
        lakehouse.silver()
    ),
    "unmatched-holdings": lambda lakehouse: quality.unmatched_holdings(
        lakehouse.silver()
    ),
    "row-counts": row_counts,
    "runs": lambda lakehouse: reports.runs(_read_load_log(lakehouse)),
    "table-loads": lambda lakehouse: reports.table_loads(_read_load_log(lakehouse)),
    "failed-loads": lambda lakehouse: reports.get_failed_attempts(
        _read_load_log(lakehouse)
    ),
}
