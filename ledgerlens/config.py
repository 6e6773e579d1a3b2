"""Study parameters as one frozen dataclass; every operator takes them as arguments."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Feature columns of the detectors, in model order.
FEATURES = (
    "log_amount",
    "amount_zscore_category",
    "days_since_last_txn",
    "supplier_txn_seq",
    "is_new_supplier",
    "month",
    "day_of_week",
)

PERIODS = ("pre_covid", "covid", "post_covid")

# Display labels used by the star schema and reports.
PERIOD_LABELS = {"pre_covid": "Pre-COVID", "covid": "COVID", "post_covid": "Post-COVID"}

# Rule-count severity labels: 0, 1, 2, 3 or more rules fired.
SEVERITY_LABELS = ("None", "Single", "Double", "Triple+")

RISK_TIERS = ("Low", "Medium", "High", "Critical")


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of the audit study (defaults are the published study's)."""

    # Inclusive period bounds, compared as calendar dates.
    pre_start: dt.date = dt.date(2019, 1, 1)
    covid_start: dt.date = dt.date(2020, 3, 23)
    covid_end: dt.date = dt.date(2022, 2, 23)
    post_end: dt.date = dt.date(2024, 12, 31)
    # Baseline window of the spend-shock analysis.
    shock_baseline_start: dt.date = dt.date(2018, 7, 1)
    shock_baseline_end: dt.date = dt.date(2019, 12, 31)
    # Amount caps per record type and the new-supplier burn-in.
    spend_cap: float = 5e7
    notice_cap: float = 2e9
    burn_in_months: int = 6
    # Isolation forest.
    n_trees: int = 300
    max_samples: int = 256
    flag_percentile: float = 98.0
    seed: int = 42
    # Local outlier factor.
    lof_k: int = 35
    # One-class SVM.
    svm_nu: float = 0.02
    svm_max_train: int = 8000
    svm_landmarks: int = 300
    # Autoencoder.
    ae_hidden: tuple = (4, 2, 4)
    ae_max_epochs: int = 500
    ae_patience: int = 15
    # Synthetic injection.
    inject_rows: int = 20000
    inject_rate: float = 0.02
    # Bootstrap replicates.
    n_bootstrap: int = 2000
    # Graphs.
    min_edge_txns: int = 2
    hub_percentile: float = 95.0
    max_pool: int = 40
    betweenness_sources: int = 1000
    # Risk scoring.
    risk_min_txns: int = 5
    risk_weights: tuple = (1 / 3, 1 / 3, 1 / 3)
    tier_percentiles: tuple = (95.0, 85.0, 60.0)
    # Sensitivity runs.
    sensitivity_percentiles: tuple = (95.0, 98.0, 99.0)
    shift_months: int = 1
    features: tuple = field(default=FEATURES)

    @property
    def burn_in_end(self) -> dt.datetime:
        """Instant after which a first payment counts as a new relationship."""
        month = self.pre_start.month - 1 + self.burn_in_months
        return dt.datetime(self.pre_start.year + month // 12, month % 12 + 1, 1)


DEFAULT = StudyConfig()
