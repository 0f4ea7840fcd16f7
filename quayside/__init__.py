"""Warehouse jobs for PySpark: ingestion, CDC, governance, usage and audience reports."""

from quayside.session import build_session

__all__ = ["build_session"]
