"""Model registry jobs: promotion, model cards, report tables, audits and lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from stayscore.functions.numeric import null_as_false
from stayscore.functions.structs import explode_records, record
from stayscore.operators import registry
from stayscore.operators.frames import once_per_request
from stayscore.operators.ordered import with_position
from stayscore.operators.registry import json_field
from stayscore.session import run_concurrently, materialize
from stayscore.settings import DEFAULTS, Settings
from stayscore.sources.tables import read_table
from stayscore.sources.workspace import Workspace

_SHORT_VERSION_LENGTH = 12
_MODEL_CARD_METRICS = ("churn_rate", "cv_f1", "val_f1", "val_roc_auc")
_REPORT_LABELS = ("0", "1", "macro avg", "weighted avg")
_REPORT_METRICS = ("precision", "recall", "f1-score", "support")
