"""Funnel, cohort and event-flow analytics for game event logs, on PySpark."""

from playtrail.funnel_spec import MATCH_FLOW, Cancel, FunnelSpec
from playtrail.window import AnalysisWindow

__all__ = ["MATCH_FLOW", "AnalysisWindow", "Cancel", "FunnelSpec"]
