"""Structured Streaming jobs. Each stores its tables and checkpoint under a single target directory.

Jobs never drop late data and can be restarted without losing or duplicating rows, so the stored
result does not depend on micro-batch boundaries.
"""

from riskmill.streaming.alerts import ReviewOutcomes, ScoreAlerts, store_sender_records
from riskmill.streaming.landing import FileLanding
from riskmill.streaming.monitors import HourlyActivity, QualityMonitor
from riskmill.streaming.patterns import (
    StructuringCases,
    TransferCashOuts,
    VelocityWindows,
)

__all__ = [
    "FileLanding",
    "HourlyActivity",
    "QualityMonitor",
    "ReviewOutcomes",
    "ScoreAlerts",
    "StructuringCases",
    "TransferCashOuts",
    "VelocityWindows",
    "store_sender_records",
]
