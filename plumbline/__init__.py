"""Plumbline: reconciliation and data-quality monitors for a listings pipeline, on Apache Spark."""

import logging

from plumbline.run import Options, output_folder, read_verdict
from plumbline.session import build_session

__all__ = ["Options", "build_session", "output_folder", "read_verdict"]

logging.getLogger(__name__).addHandler(logging.NullHandler())
