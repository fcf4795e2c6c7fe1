"""Customer segmentation and lifetime value on Spark, from a ledger of invoice lines."""

from patronage.errors import (
    CoincidingEdgesError,
    FitError,
    LedgerSchemaError,
    ModelParameterError,
    OutputFolderError,
    PatronageError,
)
from patronage.models.parameters import (
    Horizon,
    Penalties,
    PurchaseModel,
    SpendModel,
    ValueModels,
)
from patronage.models.prediction import predict_value
from patronage.operators.historical import historical_value
from patronage.operators.rfm import score_customers, segment_customers
from patronage.session import build_session
from patronage.sources.ledger import read_ledger

__all__ = [
    "CoincidingEdgesError",
    "FitError",
    "Horizon",
    "LedgerSchemaError",
    "ModelParameterError",
    "OutputFolderError",
    "PatronageError",
    "Penalties",
    "PurchaseModel",
    "SpendModel",
    "ValueModels",
    "build_session",
    "historical_value",
    "predict_value",
    "read_ledger",
    "score_customers",
    "segment_customers",
]
