"""The four spend segments and their marketing actions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when


class Segment(NamedTuple):
    """A spend segment with an inclusive lower bound of ``floor`` pounds."""

    name: str
    floor: float
    action: str


# Ordered by ascending spend threshold.
SEGMENTS = (
    Segment("Standard", float("-inf"), "Regular communication"),
    Segment("Medium Value", 500.0, "Send standard offer"),
    Segment("High Value", 2000.0, "Send premium offer"),
    Segment("VIP", 5000.0, "Assign dedicated account manager"),
)
SEGMENT_NAMES = [segment.name for segment in SEGMENTS]


def _lookup_segment(spend: Column, get_label: Callable[[Segment], str]) -> Column:
    return coalesce(
        *(
            when(spend >= segment.floor, get_label(segment))
            for segment in reversed(SEGMENTS)
        )
    )


def get_segment_name(spend: Column) -> Column:
    """Return the segment name for ``spend``, or null if ``spend`` is null."""
    return _lookup_segment(spend, lambda segment: segment.name)


def get_marketing_action(spend: Column) -> Column:
    """Return the marketing action for ``spend``, or null if ``spend`` is null."""
    return _lookup_segment(spend, lambda segment: segment.action)


def recommendation_columns(predicted: Column) -> list[Column]:
    """Return predicted spend rounded to pence, with segment and action from the unrounded value."""
    return [
        F.round(predicted, 2).alias("predicted_spend"),
        get_segment_name(predicted).alias("segment"),
        get_marketing_action(predicted).alias("action"),
    ]
