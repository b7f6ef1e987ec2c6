"""Payment fraud monitoring on Spark: scoring, alerts, profiles, models and stream health."""

from tillwatch.config import HealthLimits, Rules

__all__ = ["HealthLimits", "Rules"]
