"""Business parameters shared by the jobs.

Every threshold a report uses lives here, so a team can change the as-of date, the top plan or a
cut-off in one place. The defaults are the ones the analyses were designed with.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone


@dataclass(frozen=True)
class Params:
    # Snapshot as-of date; tenure and cohort age run to this day.
    as_of: date = date(2025, 6, 1)
    # Later day to which the dated snapshot carries the customer table.
    dated_snapshot: date = date(2025, 8, 1)
    # The plan everybody is upsold to.
    top_plan: str = "Suite"
    # Net revenue retention: signups before the cutoff form the starting book; expansion is
    # measured against the entry price below.
    nrr_cutoff: date = date(2024, 1, 1)
    nrr_base_price: int = 20
    # Retention horizons in months for the cohort reports.
    horizons: tuple[int, ...] = (3, 6, 12, 18, 24)
    # Score thresholds (scores are on a 0..100 scale).
    risk_score: float = 60.0
    quadrant_upsell_score: float = 50.0
    impact_upsell_score: float = 60.0
    # Health check: active customers at this tenure month with little usage.
    health_check_month: int = 3
    # Band limits for the exploratory reports (percent).
    country_high_churn: float = 35.0
    industry_high_churn: float = 38.0
    # Upsell shortlist size.
    shortlist_size: int = 100
    # Seeded sample for the scatter chart.
    sample_size: int = 500
    seed: int = 42
    test_share: float = 0.2
    folds: int = 5
    # Revenue roll-forward: opening balance and monthly expansion / churn rates.
    rollforward_opening: float = 480000.0
    rollforward_expansion: float = 0.0175
    rollforward_churn: float = 0.0415
    # Conversion scenarios for the upsell potential.
    conversion_rates: tuple[float, ...] = (0.01, 0.05, 0.10)
    # Usage windows, half-open [start, end) in UTC.
    usage_window: tuple[datetime, datetime] = field(
        default=(datetime(2025, 5, 2, tzinfo=timezone.utc), datetime(2025, 6, 1, tzinfo=timezone.utc))
    )
    ticket_window: tuple[datetime, datetime] = field(
        default=(datetime(2025, 3, 3, tzinfo=timezone.utc), datetime(2025, 6, 1, tzinfo=timezone.utc))
    )
    # Churn classifier: random forest size, depth and smallest leaf.
    churn_trees: int = 200
    churn_depth: int = 8
    churn_min_leaf: int = 10
    # Upsell classifier: boosting rounds and tree depth.
    upsell_rounds: int = 100
    upsell_depth: int = 4
    # Partitions of the training rows. Trees sample by partition, so the scores depend on this number and
    # not on the session's settings.
    training_partitions: int = 16
    # Churn forecast: months to forecast from (the first ones are the backtest), how many months ahead, how many
    # months of known outcomes to learn from, and the size of the forest.
    forecast_months: tuple[date, ...] = (date(2025, 2, 1), date(2025, 5, 1))
    forecast_ahead: int = 3
    forecast_training_months: int = 6
    forecast_trees: int = 100
    forecast_depth: int = 8
    forecast_min_leaf: int = 20
    # Shift of a plan's mean score, or of its share of high scores, beyond which the model should be trained again.
    drift_tolerance: float = 5.0
    # Classification threshold on the churn probability.
    churn_threshold: float = 0.5


DEFAULT = Params()
