"""Business rules for event windowing, cart scoring and segmentation."""

from dataclasses import dataclass

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Source event types, in funnel order. Values must match exactly.
VIEW = "view"
CART = "cart"
REMOVAL = "remove_from_cart"
PURCHASE = "purchase"
EVENT_TYPES = (VIEW, CART, REMOVAL, PURCHASE)


@dataclass(frozen=True)
class Windowing:
    """Cart window duration and allowed lateness for streaming events."""

    seconds: int = 5 * MINUTE
    lateness_seconds: int = 10 * MINUTE

    def __post_init__(self) -> None:
        if self.seconds <= 0 or self.lateness_seconds < 0:
            raise ValueError(
                "a window needs a positive length and a lateness of at least 0"
            )


@dataclass(frozen=True)
class ScoringRules:
    """Scoring parameters for an abandoned cart's value, size and views; defaults are current."""

    base_points: int = 40
    mid_value: float = 500.0
    mid_points: int = 15
    high_value: float = 1000.0
    high_points: int = 35
    multi_cart_points: int = 15
    views_low: int = 5
    views_high: int = 20
    engaged_points: int = 10
    excess_points: int = -10
    score_floor: int = 5
    score_cap: int = 99


@dataclass(frozen=True)
class Segments:
    """Labeled ``(lower, upper]`` score ranges. The highest segment qualifies for retargeting."""

    edges: tuple[int, ...] = (0, 50, 75, 100)
    labels: tuple[str, ...] = ("cold", "warm", "hot")

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError(
                "segments need rising edges, one more than there are labels"
            )


@dataclass(frozen=True)
class VipRule:
    """Minimum value and score for a cart to qualify as VIP."""

    min_value: float = 500.0
    min_score: int = 75


WINDOWING = Windowing()
SCORING = ScoringRules()
SEGMENTS = Segments()
VIP = VipRule()
