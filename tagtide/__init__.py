"""Trending-tag leaderboards ("boards") and analytics over short messages, on Apache Spark."""

from tagtide.settings import DEFAULTS, BoardSettings

__all__ = ["DEFAULTS", "BoardSettings"]
