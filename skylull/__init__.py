"""Spark jobs that measure how a disruption changed air traffic, flight times and delays."""

from skylull.session import build_session
from skylull.sources.inputs import Inputs
from skylull.study import DEFAULT_STUDY, Study

__all__ = ["DEFAULT_STUDY", "Inputs", "Study", "build_session"]
