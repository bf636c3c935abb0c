"""Schema and constraints of the customer dataset, and the feature lists derived from them."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A required column with its allowed range and, if categorical, its labels indexed by zero-based code."""

    name: str
    display_name: str
    low: int
    high: int
    labels: tuple[str, ...] = ()
    whole: bool = True
    ends_allowed: bool = True

    @property
    def least(self) -> float:
        """The smallest allowed value."""
        return self.low if self.ends_allowed else math.nextafter(self.low, math.inf)

    @property
    def greatest(self) -> float:
        """The largest allowed value."""
        return self.high if self.ends_allowed else math.nextafter(self.high, -math.inf)

    @property
    def coded(self) -> bool:
        """Whether the column is categorical rather than numeric."""
        return bool(self.labels)

    @property
    def rule(self) -> str:
        """The name of the validation rule reported for out-of-range values."""
        return "allowed_values" if self.coded else "range"

    @property
    def dtype(self) -> str:
        """The column's Spark type."""
        return "int" if self.whole else "double"


_NO_YES = ("No", "Yes")

# Names, display names, ranges and category labels of the model's raw inputs, in table column order.
RAW_FIELDS = (
    Field("gender", "Gender", 0, 1, ("Male", "Female")),
    Field("age", "Age", 18, 100),
    Field("partner", "Partner", 0, 1, _NO_YES),
    Field("dependents", "Dependents", 0, 1, _NO_YES),
    Field("tenure_months", "Tenure", 0, 120),
    Field(
        "monthly_charges", "Monthly Charges", 0, 500, whole=False, ends_allowed=False
    ),
    Field("contract_type", "Contract", 0, 2, ("Monthly", "Annual", "Biennial")),
    Field(
        "payment_method",
        "Payment Method",
        0,
        3,
        ("Bank Transfer", "Credit Card", "E-Check", "Mailed Check"),
    ),
    Field("paperless_billing", "Paperless Billing", 0, 1, _NO_YES),
    Field("internet_service", "Internet Service", 0, 2, ("None", "DSL", "Fiber Optic")),
    Field("online_security", "Online Security", 0, 1, _NO_YES),
    Field("tech_support", "Tech Support", 0, 1, _NO_YES),
    Field("num_tickets", "Support Tickets", 0, 50),
)
FIELDS = (*RAW_FIELDS, Field("churn", "Churn", 0, 1, ("Retained", "Churned")))

REQUIRED_COLUMNS = tuple(field.name for field in FIELDS)
RAW_FEATURES = tuple(field.name for field in RAW_FIELDS)
DERIVED_FEATURES = ("senior_citizen", "total_charges", "ticket_rate")
FEATURES = RAW_FEATURES + DERIVED_FEATURES

NUMERIC_FEATURES = (
    "age",
    "tenure_months",
    "monthly_charges",
    "num_tickets",
    "total_charges",
    "ticket_rate",
)
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if name not in NUMERIC_FEATURES)

# Feature matrix layout: five standardized features, followed by eleven passthrough features.
SCALED_FEATURES = (
    "age",
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "ticket_rate",
)
UNSCALED_FEATURES = (
    "gender",
    "partner",
    "dependents",
    "senior_citizen",
    "contract_type",
    "payment_method",
    "paperless_billing",
    "internet_service",
    "online_security",
    "tech_support",
    "num_tickets",
)

SENIOR_AGE = 65
# A customer is predicted to churn when the probability is strictly greater than this threshold.
DECISION_THRESHOLD = 0.5
