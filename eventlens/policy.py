"""Autoscaling policies: risk score weights and the conditions that trigger a scaling action."""

from dataclasses import dataclass

# Minimum denominator for the input rate trend, so the trend stays finite for an idle service.
MIN_TREND_BASE = 0.1

_MIN_ONE_FIELDS = (
    "lag_target",
    "delay_target_ms",
    "up_confirm",
    "down_confirm",
    "max_replicas",
)
_NON_NEGATIVE_FIELDS = ("up_step", "down_step", "cooldown_seconds", "min_replicas")


@dataclass(frozen=True)
class Policy:
    """Risk score targets, weights and hysteresis settings used to compute scaling recommendations.

    Scales up by ``up_step`` replicas after ``up_confirm`` consecutive ticks above ``up_threshold``, and down by
    ``down_step`` after ``down_confirm`` consecutive ticks below ``down_threshold``. Ticks within ``cooldown_seconds``
    of a scaling action do not count toward either streak.
    """

    lag_target: float = 250.0
    delay_target_ms: float = 1200.0
    lag_weight: float = 0.45
    delay_weight: float = 0.35
    trend_weight: float = 0.25
    cost_weight: float = 0.2
    up_threshold: float = 1.0
    down_threshold: float = 0.35
    up_step: int = 1
    down_step: int = 1
    up_confirm: int = 2
    down_confirm: int = 3
    cooldown_seconds: int = 60
    min_replicas: int = 1
    max_replicas: int = 6

    def __post_init__(self) -> None:
        for field_names, min_value in ((_MIN_ONE_FIELDS, 1), (_NON_NEGATIVE_FIELDS, 0)):
            for name in field_names:
                if getattr(self, name) < min_value:
                    raise ValueError(f"{name} must be at least {min_value}")
        if self.min_replicas > self.max_replicas:
            raise ValueError("min_replicas must not exceed max_replicas")
        if self.down_threshold > self.up_threshold:
            raise ValueError("down_threshold must not exceed up_threshold")

    @property
    def longest_streak(self) -> int:
        """Maximum lookback of any scaling decision, in ticks."""
        return max(self.up_confirm, self.down_confirm)


@dataclass(frozen=True)
class CpuPolicy:
    """Baseline autoscaling policy that keeps each replica at ``target_utilization`` of its ``requested_cores``.

    Each step multiplies the replica count by at most ``up_factor`` and retains at least ``down_factor`` of the last
    minute's peak count. It never scales below the highest recommendation in the last ``stabilization_seconds``.
    """

    requested_cores: float = 0.1
    target_utilization: float = 0.6
    up_factor: float = 2.0
    down_factor: float = 0.5
    stabilization_seconds: int = 120
    min_replicas: int = 1
    max_replicas: int = 15

    def __post_init__(self) -> None:
        if min(self.requested_cores, self.target_utilization) <= 0:
            raise ValueError("requested_cores and target_utilization must be positive")
        if not 0 <= self.down_factor <= 1 <= self.up_factor:
            raise ValueError(
                "down_factor must lie between 0 and 1, and up_factor must be at least 1"
            )
        if self.min_replicas > self.max_replicas:
            raise ValueError("min_replicas must not exceed max_replicas")


DEFAULT_POLICY = Policy()
DEPLOYED_POLICY = Policy(max_replicas=15)
