"""Spark jobs for a spare-parts mart, a hospital capacity forecast and the reports built on them."""

from martwright.plans.rules import MartRules
from martwright.session import build_session
from martwright.sources.landing import Landing

__all__ = ["Landing", "MartRules", "build_session"]
