"""Time-based train/test split."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.clock import HOUR, MINUTE, floor_time, shifted
from tagtide.operators.messages import collect_timestamp_literal


@dataclass(frozen=True, eq=False)
class Holdout:
    """Holdout bounds: ``last_minute`` is the latest arrival truncated to the minute; ``cut`` is one hour earlier."""

    cut: Column
    last_minute: Column

    @classmethod
    def of(cls, messages: DataFrame) -> "Holdout":
        last_minute = floor_time(
            collect_timestamp_literal(messages, F.max("received_at")), MINUTE
        )
        return cls(shifted(last_minute, -HOUR), last_minute)
