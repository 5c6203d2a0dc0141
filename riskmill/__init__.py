"""Payment-risk analytics on PySpark: ingest, score, model, test, evaluate and monitor payments."""

from riskmill.domain import Screen

__all__ = ["Screen"]
