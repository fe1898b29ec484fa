"""Flight-delay analytics and prediction on Apache Spark."""

from aerolag.session import build_session
from aerolag.workspace import Workspace

__all__ = ["Workspace", "build_session"]
