"""Lending policy constants and training settings."""

from dataclasses import dataclass
from datetime import date

# Merchant category codes (MCCs) for financial distress (pawn shops, cash advances, debt
# collectors), gambling, and discretionary spending (travel, dining, entertainment).
DISTRESS_MCCS = (5933, 6010, 6011, 6051, 7321)
GAMBLING_MCCS = (7801, 7995)
DISCRETIONARY_MCCS = (4722, 5812, 5813, 5814, 7011, 7832, 7996)

# Model features and their types. The order defines the feature indices used by the trees.
FEATURE_TYPES = {
    "txn_sum": "double",
    "txn_mean": "double",
    "txn_count": "bigint",
    "txn_max": "double",
    "spending_cv": "double",
    "txn_regularity_days": "double",
    "days_since_last_txn": "bigint",
    "dti_ratio": "double",
    "estimated_savings_rate": "double",
    "distress_txn_count": "bigint",
    "gambling_spend_ratio": "double",
    "is_debt_free": "int",
    "high_savings_behavior": "int",
    "financial_discipline_score": "double",
    "age_cushion_interaction": "double",
    "geo_cluster": "int",
}
MODEL_FEATURES = tuple(FEATURE_TYPES)
BEHAVIORAL_FEATURES = MODEL_FEATURES[:-1]

# Feature engineering: the epsilon for zero denominators, the age bounds outside which age adds
# risk, the long-tailed features to log-transform, and the features to clip to cohort quantiles.
EPSILON = 1e-6
DAYS_PER_YEAR = 365.25
HIGH_SAVINGS_RATE = 0.25
YOUNG_UNDER, OLD_OVER = 30, 60
OLD_AGE_WEIGHT = 1.5
LOG_TRANSFORMED_FEATURES = (
    "txn_sum",
    "txn_mean",
    "txn_max",
    "spending_cv",
    "dti_ratio",
)
CLIPPED_FEATURES = (
    "txn_regularity_days",
    "financial_discipline_score",
    "age_cushion_interaction",
)
CLIP_QUANTILES = (0.01, 0.99)

# Scoring policy: the fractional score discount for each low-risk behaviour, the cap on their sum,
# the published score range, the risk band boundaries and the (inclusive) rejection threshold.
DISCOUNTS = {"Debt-Free": 0.40, "High Savings": 0.25, "High Discipline": 0.15}
MAX_DISCOUNT = 0.75
HIGH_DISCIPLINE_QUANTILE = 0.75
MIN_SCORE, MAX_SCORE = 5, 95
MEDIUM_RISK_FROM, HIGH_RISK_FROM = 40, 70
DEFAULT_THRESHOLD = 70

# Default snapshot date that monitoring compares the current portfolio against.
BASELINE_DATE = date(2024, 1, 1)
REPORTED_PERCENTILES = (1, 50, 75, 99)

SEED = 42


@dataclass(frozen=True)
class Settings:
    """Parameters that determine the output of a training run for a given dataset."""

    seed: int = SEED
    test_fraction: float = 0.2
    geo_clusters: int = 10
    n_trees: int = 100
    sample_size: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.test_fraction < 1:
            raise ValueError(
                f"test_fraction must lie between 0 and 1, got {self.test_fraction}"
            )
        for name, minimum in (("geo_clusters", 1), ("n_trees", 1), ("sample_size", 2)):
            if getattr(self, name) < minimum:
                raise ValueError(
                    f"{name} must be at least {minimum}, got {getattr(self, name)}"
                )


DEFAULT_SETTINGS = Settings()


def validate_threshold(threshold: object) -> None:
    """Refuse a rejection threshold that is not an integer from 0 to 100."""
    if type(threshold) is not int or not 0 <= threshold <= 100:
        raise ValueError(
            f"threshold must be an integer from 0 to 100, got {threshold!r}"
        )
