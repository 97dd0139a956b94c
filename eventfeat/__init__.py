"""Point-in-time features, profiles and next-month forecasts from event logs, on Spark."""

from eventfeat.session import build_session
from eventfeat.snapshot import Snapshot

__all__ = ["Snapshot", "build_session"]
__version__ = "0.2.1"
