"""Thresholds and allowed values."""

from dataclasses import dataclass

# Allowed values for a valid payment.
CURRENCIES = ("USD",)
DEVICE_TYPES = ("MOBILE", "WEB")
PAYMENT_METHODS = ("CREDIT_CARD", "DEBIT_CARD", "UPI")
MINIMUM_AMOUNT = 10.0

# Default risk score when none is stored, and the score and category written by a profile update.
DEFAULT_RISK = 0.1
UPDATED_RISK = 0.5
UNKNOWN_CATEGORY = "UNKNOWN"


@dataclass(frozen=True)
class Rules:
    """Fraud rule thresholds. A rule fires when a value is strictly above its threshold.

    Attributes:
        high_amount: payment amount threshold.
        rapid_count: maximum payments per user in one batch, window or session.
        velocity_seconds: trailing window length for the event-time velocity rule.
        hop_seconds: maximum gap between payments for a country change to be suspicious.
        spike_ratio: threshold for the ratio of the amount to the user's average.
        outlier_z: z-score threshold, in standard deviations above the user's average.
        risky_merchant: merchant risk score threshold.
    """

    high_amount: float = 1200.0
    rapid_count: int = 3
    velocity_seconds: int = 3600
    hop_seconds: int = 3600
    spike_ratio: float = 4.0
    outlier_z: float = 3.0
    risky_merchant: float = 0.7


@dataclass(frozen=True)
class HealthLimits:
    """Upper limits for stream health checks.

    Attributes:
        max_lag: consumer lag, in messages.
        max_gap_seconds: age of the latest stored transaction.
        max_failed_restarts: failed restarts since the last healthy check before the circuit breaker trips.
    """

    max_lag: int = 40000
    max_gap_seconds: int = 300
    max_failed_restarts: int = 3
