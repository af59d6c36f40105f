"""Load, conform and reconcile facility-level health counts from KHIS, DATIM and NDW on Spark."""

from tritally.session import build_session
from tritally.sinks.store import Store
from tritally.sources.tables import Tables

__all__ = ["Store", "Tables", "build_session"]
