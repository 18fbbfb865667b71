"""Batch and streaming abandoned-cart analytics for e-commerce clickstreams on Apache Spark."""

from cartflow.operators.carts import cart_features, detect_abandoned, score_abandoned
from cartflow.operators.events import decode_messages, timed_events
from cartflow.rules import ScoringRules, Segments, VipRule, Windowing
from cartflow.session import build_session, configure

__version__ = "0.2.0"

__all__ = [
    "ScoringRules",
    "Segments",
    "VipRule",
    "Windowing",
    "build_session",
    "cart_features",
    "configure",
    "decode_messages",
    "detect_abandoned",
    "score_abandoned",
    "timed_events",
]
