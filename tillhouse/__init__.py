"""Tillhouse: a retail data warehouse on Spark, from point-of-sale extracts to business reports."""

from tillhouse.functions.calendar import Calendar
from tillhouse.session import build_session
from tillhouse.sources.star import Star
from tillhouse.sources.warehouse import Warehouse, open_star

__all__ = ["Calendar", "Star", "Warehouse", "build_session", "open_star"]
