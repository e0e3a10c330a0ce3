"""Load, clean, check and audit tables on Spark from short declarative specs."""

from tidemark.errors import LoadError, QualityGateError, SpecError, TidemarkError
from tidemark.plans.gate import enforce_checks
from tidemark.plans.loader import load_tables
from tidemark.plans.run import retry_failed, run_batch
from tidemark.session import build_session
from tidemark.sources.zones import Zones
from tidemark.specs import Domain, TableSpec
from tidemark.specs.batch import Batch
from tidemark.specs.config import read_domain

__all__ = [
    "Batch",
    "Domain",
    "LoadError",
    "QualityGateError",
    "SpecError",
    "TableSpec",
    "TidemarkError",
    "Zones",
    "build_session",
    "enforce_checks",
    "load_tables",
    "read_domain",
    "retry_failed",
    "run_batch",
]
