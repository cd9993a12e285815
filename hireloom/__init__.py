"""Spark recruiting pipelines for job publishing, application ingestion, ad tests and reporting."""

from hireloom.session import build_session, prepare_session
from hireloom.settings import DateRange, Settings
from hireloom.sources.warehouse import Warehouse

__all__ = ["DateRange", "Settings", "Warehouse", "build_session", "prepare_session"]
