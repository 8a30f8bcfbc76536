"""Central configuration for all risk scoring parameters."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Scoring thresholds, points, weights and durations. Amounts are never converted between currencies."""

    # Thresholds and points for transaction-level rules.
    large_amount: float = 5_000
    large_amount_points: int = 20
    very_large_amount: float = 10_000
    very_large_amount_points: int = 40
    amount_step: float = 1_000
    near_threshold_remainder: float = 990
    near_threshold_points: int = 15
    round_amount_from: float = 10_000
    round_amount_points: int = 15
    external_points: int = 10

    # Velocity rules, based on a user's transaction count within a window.
    elevated_frequency: int = 3
    elevated_frequency_points: int = 15
    high_frequency: int = 5
    high_frequency_points: int = 30

    # Model score: points per class and the minimum score for each label.
    flagged_points: int = 50
    blocked_points: int = 100
    flagged_label_from: float = 40
    blocked_label_from: float = 70

    # Weighting of the rule and model scores, and the lower bound of each risk level.
    max_score: int = 100
    rules_weight: float = 0.5
    medium_from: float = 26
    high_from: float = 51
    critical_from: float = 76

    # User window duration and slide, and the allowed client clock skew in bounded-state streams.
    window_seconds: int = 3_600
    slide_seconds: int = 300
    max_delay_seconds: int = 3_600
    max_lead_seconds: int = 300

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.window_seconds:
            raise ValueError("slide_seconds must lie between 1 and window_seconds")
        if self.window_seconds % self.slide_seconds:
            raise ValueError("window_seconds must be a multiple of slide_seconds")
        if not 0 <= self.rules_weight <= 1:
            raise ValueError("rules_weight must lie between 0 and 1")

    @property
    def slots_per_window(self) -> int:
        """Number of slide intervals per window, which equals the number of windows per transaction."""
        return self.window_seconds // self.slide_seconds


DEFAULT_POLICY = Policy()
