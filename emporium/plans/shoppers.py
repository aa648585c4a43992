"""Session analytics: behaviour segments and held-out purchase scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import shoppers as M
from emporium.plans.staging import staged
from emporium.specs import SESSIONS

KEY = ["batch_id", "line_no", "landed_at"]


def held_out_cycles() -> Column:
    """Hold out every fifth group of a hundred cycles, so whole deliveries stay together."""
    return (F.floor(F.col("batch_id") / 100) % 5) == 0


def session_segments(spark: SparkSession, feed_dir: str, k: int = 5) -> DataFrame:
    """Every staged session with its behaviour segment."""
    sessions = staged(spark, feed_dir, SESSIONS)
    return M.segment_sessions(sessions, k=k, keep=[*KEY, "event_id", "Revenue"])


def segment_profiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Size, purchase share and mean behaviour of five segments of all staged sessions."""
    return M.segment_profiles(staged(spark, feed_dir, SESSIONS))


def purchase_intent_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Train on sessions outside the held-out cycles; score every held-out session."""
    sessions = staged(spark, feed_dir, SESSIONS)
    test = held_out_cycles()
    model = M.fit_purchase_model(sessions.where(~test))
    return M.score_purchase(model, sessions.where(test), KEY)
