"""Declared column roles of a subscriber table.

One frozen spec drives the read schema, the production fills, the label, the
feature list, the scoring-request defaults and the request validation rules.
The telecom preset below is a parameter value, not a hard-coded assumption:
every operator takes a ``ChurnSpec`` so the same code runs on other tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Numeric features, in declared order (numerics come first in every design).
NUMERIC_FEATURES = (
    "Age",
    "Number_of_Referrals",
    "Tenure_in_Months",
    "Monthly_Charge",
    "Total_Charges",
    "Total_Refunds",
    "Total_Extra_Data_Charges",
    "Total_Long_Distance_Charges",
    "Total_Revenue",
)

# Categorical features, in declared order.
CATEGORICAL_FEATURES = (
    "Gender",
    "Married",
    "State",
    "Value_Deal",
    "Phone_Service",
    "Multiple_Lines",
    "Internet_Service",
    "Internet_Type",
    "Online_Security",
    "Online_Backup",
    "Device_Protection_Plan",
    "Premium_Support",
    "Streaming_TV",
    "Streaming_Movies",
    "Streaming_Music",
    "Unlimited_Data",
    "Contract",
    "Paperless_Billing",
    "Payment_Method",
)

# The nine columns that are NULL together for customers without internet service.
INTERNET_BLOCK = (
    "Internet_Type",
    "Online_Security",
    "Online_Backup",
    "Device_Protection_Plan",
    "Premium_Support",
    "Streaming_TV",
    "Streaming_Movies",
    "Streaming_Music",
    "Unlimited_Data",
)

# Production fills: structural NULLs become these labels.
PRODUCTION_FILLS = {
    "Value_Deal": "None",
    "Multiple_Lines": "No",
    "Internet_Type": "None",
    "Online_Security": "No",
    "Online_Backup": "No",
    "Device_Protection_Plan": "No",
    "Premium_Support": "No",
    "Streaming_TV": "No",
    "Streaming_Movies": "No",
    "Streaming_Music": "No",
    "Unlimited_Data": "No",
    "Churn_Category": "Others",
    "Churn_Reason": "Others",
}

# Defaults of the optional fields of a scoring request.
REQUEST_DEFAULTS = {
    "Number_of_Referrals": 0,
    "Total_Charges": 0.0,
    "Total_Refunds": 0.0,
    "Total_Extra_Data_Charges": 0.0,
    "Total_Long_Distance_Charges": 0.0,
    "Total_Revenue": 0.0,
    "Gender": "Male",
    "Phone_Service": "Yes",
    "Internet_Service": "Yes",
    "Unlimited_Data": "Yes",
    "Paperless_Billing": "Yes",
    "Married": "No",
    "Multiple_Lines": "No",
    "Online_Security": "No",
    "Online_Backup": "No",
    "Device_Protection_Plan": "No",
    "Premium_Support": "No",
    "Streaming_TV": "No",
    "Streaming_Movies": "No",
    "Streaming_Music": "No",
    "State": "Uttar Pradesh",
    "Value_Deal": "None",
    "Internet_Type": "Fiber Optic",
    "Payment_Method": "Credit Card",
}

# Fields a scoring request must carry; they are never defaulted.
REQUIRED_REQUEST_FIELDS = ("Age", "Tenure_in_Months", "Contract", "Monthly_Charge")

# Inclusive ranges of numeric request fields (None: unbounded on that side).
REQUEST_RANGES = {
    "Age": (18, 120),
    "Tenure_in_Months": (0, 600),
    "Number_of_Referrals": (0, 100),
    "Monthly_Charge": (0, 1000),
    "Total_Charges": (0, None),
    "Total_Refunds": (0, None),
    "Total_Extra_Data_Charges": (0, None),
    "Total_Long_Distance_Charges": (0, None),
    "Total_Revenue": (0, None),
}

CONTRACTS = ("Month-to-Month", "One Year", "Two Year")
GENDERS = ("Male", "Female")
YES_NO = ("Yes", "No")

# The 13 Yes/No request fields.
YES_NO_FIELDS = (
    "Married",
    "Phone_Service",
    "Multiple_Lines",
    "Internet_Service",
    "Online_Security",
    "Online_Backup",
    "Device_Protection_Plan",
    "Premium_Support",
    "Streaming_TV",
    "Streaming_Movies",
    "Streaming_Music",
    "Unlimited_Data",
    "Paperless_Billing",
)


# The 32 columns of the raw export, in source order, with their types.
SUBSCRIBER_COLUMNS = (
    ("Customer_ID", "string"),
    ("Gender", "string"),
    ("Age", "int"),
    ("Married", "string"),
    ("State", "string"),
    ("Number_of_Referrals", "int"),
    ("Tenure_in_Months", "int"),
    ("Value_Deal", "string"),
    ("Phone_Service", "string"),
    ("Multiple_Lines", "string"),
    ("Internet_Service", "string"),
    ("Internet_Type", "string"),
    ("Online_Security", "string"),
    ("Online_Backup", "string"),
    ("Device_Protection_Plan", "string"),
    ("Premium_Support", "string"),
    ("Streaming_TV", "string"),
    ("Streaming_Movies", "string"),
    ("Streaming_Music", "string"),
    ("Unlimited_Data", "string"),
    ("Contract", "string"),
    ("Paperless_Billing", "string"),
    ("Payment_Method", "string"),
    ("Monthly_Charge", "double"),
    ("Total_Charges", "double"),
    ("Total_Refunds", "double"),
    ("Total_Extra_Data_Charges", "double"),
    ("Total_Long_Distance_Charges", "double"),
    ("Total_Revenue", "double"),
    ("Customer_Status", "string"),
    ("Churn_Category", "string"),
    ("Churn_Reason", "string"),
)

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}


def _subscriber_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(name, _TYPES[kind], True) for name, kind in SUBSCRIBER_COLUMNS]
    )


SUBSCRIBER_SCHEMA = _subscriber_schema()


@dataclass(frozen=True)
class ChurnSpec:
    """Roles of the columns of one subscriber table."""

    key: str = "Customer_ID"
    target: str = "Customer_Status"
    positive: str = "Churned"
    negative: str = "Stayed"
    unlabelled: str = "Joined"
    banned: tuple[str, ...] = ("Churn_Category", "Churn_Reason", "Customer_ID")
    leaking: tuple[str, ...] = ("Churn_Category", "Churn_Reason")
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    fills: dict = field(default_factory=lambda: dict(PRODUCTION_FILLS))
    contract_col: str = "Contract"
    month_to_month: str = "Month-to-Month"
    tenure_col: str = "Tenure_in_Months"
    revenue_col: str = "Total_Revenue"
    internet_block: tuple[str, ...] = INTERNET_BLOCK
    deal_col: str = "Value_Deal"
    intervention_cost: float = 1.0
    missed_churner_cost: float = 8.0
    schema: T.StructType = SUBSCRIBER_SCHEMA

    def __post_init__(self) -> None:
        validate_spec(self)

    @property
    def features(self) -> tuple[str, ...]:
        """The declared features, numerics first."""
        return tuple(self.numeric) + tuple(self.categorical)

    @property
    def feature_fills(self) -> dict:
        """Fills that apply to feature columns (churn columns excluded)."""
        return {c: v for c, v in self.fills.items() if c in self.categorical}


class SpecError(ValueError):
    """A spec, or a feature list, that would break modelling."""


def validate_spec(spec: ChurnSpec) -> None:
    """Reject settings that would leak the label or make the cost model absurd."""
    if not spec.banned:
        raise SpecError("the list of banned columns is empty")
    if spec.missed_churner_cost <= spec.intervention_cost:
        raise SpecError(
            "missed_churner_cost must exceed intervention_cost, got "
            f"{spec.missed_churner_cost} <= {spec.intervention_cost}"
        )
    roles = list(spec.numeric) + list(spec.categorical) + [spec.target]
    seen = set()
    for col in roles:
        if col in seen:
            raise SpecError(f"column {col!r} has more than one role")
        seen.add(col)
    for col, value in spec.fills.items():
        if not isinstance(value, str):
            raise SpecError(f"fill value of {col!r} must be a string, got {value!r}")
    assert_no_banned_features(spec.features, spec)


def assert_no_banned_features(columns, spec: ChurnSpec) -> None:
    """Refuse a feature list that names the key or a label-leaking column."""
    bad = sorted(set(columns) & (set(spec.banned) | {spec.target}))
    if bad:
        raise SpecError(f"banned columns in the feature list: {bad}")


TELECOM = ChurnSpec()
