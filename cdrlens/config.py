"""Default parameters of the analytics jobs and the fixed labels they emit."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Event types derived from the message text.
CONSULTATION = "consultation"
SUCCESS = "transaction_success"
FAILURE = "transaction_failed"
UNKNOWN = "unknown"

# Message texts that identify a balance check and a successful purchase.
MSG_CONSULTATION = "Suivi conso"
MSG_SUCCESS = "success"

# Fallback description for a failure code missing from the error dictionary.
UNDOCUMENTED_CODE_PREFIX = "Code non documente ("

# Label of a slot without any failure in the dominant-cause tables.
NO_FAILURE_LABEL = "aucun echec identifie sur ce creneau"

# Cause classes: normal business refusal, technical incident, to be checked.
STATUS_BUSINESS = "metier_stable"
STATUS_TECHNICAL = "technique_ponctuelle"
STATUS_TO_CHECK = "a_verifier"
UNLISTED_CAUSE_INTERPRETATION = (
    "Cause absente du referentiel : a examiner par un analyste."
)

# Periods of the forecast protocol.
CALIBRATION = "calibration"
RETROSPECTIVE = "validation_retrospective"
BLIND_TEST = "test_aveugle"

# Trend labels: up, down, stable, not assessable.
TREND_UP = "hausse"
TREND_DOWN = "baisse"
TREND_STABLE = "stable"
TREND_NOT_ASSESSABLE = "non_evaluable"

# Alert types: revenue only, failure rate only, both.
ALERT_REVENUE = "ca"
ALERT_RATE = "taux_echec"
ALERT_BOTH = "ca_et_taux_echec"

# Forecast targets, in the order used for feature vectors.
MEASURES = ("revenue", "transactions", "failure_rate")

# Priorities of offer recommendations and their sort rank.
PRIORITY_RANK = {
    "technique_critique": 0,
    "anomalie_detectee": 1,
    "taux_critique_non_technique": 2,
    "vigilance": 3,
    "opportunite": 4,
    "marketing": 5,
    "neutre": 6,
}


@dataclass(frozen=True)
class Params:
    """Thresholds of the jobs. Defaults are the production settings."""

    min_attempts: int = 1000
    min_days: int = 10
    trend_threshold: float = 0.10
    trend_days: int = 5
    critical_rate: float = 0.50
    watch_rate: float = 0.70
    rise_pct: float = 20.0
    fall_pct: float = -30.0
    dominance: float = 0.60
    contamination: float = 0.15
    revenue_alert_pct: float | None = 27.7
    rate_alert: float = 0.15
    retry_failures: int = 2
    blocked_failures: int = 3
    drop_change: float = -0.20
    n_folds: int = 5
    cutoff: dt.datetime = dt.datetime(2026, 7, 25, 23, 59, 59)
    forest_trees: int = 200
    forest_depth: int = 8
    forest_bins: int = 32
    seed: int = 42
    boosted_rounds: int = 200
    boosted_depth: int = 6
    boosted_step: float = 0.3
    season: int = 48
    holt_winters_grid: tuple[float, ...] = field(default=(0.1, 0.3, 0.5, 0.7, 0.9))
