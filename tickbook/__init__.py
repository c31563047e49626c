"""An option-pricing tick store and analytics library built on Spark."""

from tickbook.operators.grid import LoadRequest
from tickbook.session import start_session
from tickbook.store import TickStore

__all__ = ["LoadRequest", "TickStore", "start_session"]
