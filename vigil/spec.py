"""Feature specification of the census income classifier.

One ``FeatureSpec`` drives every operator: which columns are numeric or
categorical, their order in the model, their allowed values, request defaults and
bounds. Columns always resolve by name, never by position.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeatureSpec:
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str
    raw_order: tuple[str, ...]
    monitored: tuple[str, ...]
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    bounds: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)

    @property
    def features(self) -> tuple[str, ...]:
        """Model order: numerics first, then categoricals."""
        return self.numeric + self.categorical

    @property
    def monitored_numeric(self) -> tuple[str, ...]:
        return tuple(c for c in self.monitored if c in self.numeric)

    @property
    def monitored_categorical(self) -> tuple[str, ...]:
        return tuple(c for c in self.monitored if c in self.categorical)


# Clean category values of the census extract (case-sensitive; anything else is dirty).
CLEAN_VALUES: dict[str, tuple[str, ...]] = {
    "workclass": ("Private", "Self-emp-not-inc", "Self-emp-inc", "Federal-gov", "Local-gov",
                  "State-gov", "Without-pay", "Never-worked"),
    "education": ("Bachelors", "Some-college", "11th", "HS-grad", "Prof-school", "Assoc-acdm",
                  "Assoc-voc", "9th", "7th-8th", "12th", "Masters", "1st-4th", "10th", "Doctorate",
                  "5th-6th", "Preschool"),
    "marital_status": ("Married-civ-spouse", "Divorced", "Never-married", "Separated", "Widowed",
                       "Married-spouse-absent", "Married-AF-spouse"),
    "relationship": ("Wife", "Own-child", "Husband", "Not-in-family", "Other-relative", "Unmarried"),
    "race": ("White", "Asian-Pac-Islander", "Amer-Indian-Eskimo", "Other", "Black"),
    "sex": ("Male", "Female"),
}

# Serving defaults for optional request fields; age has none.
REQUEST_DEFAULTS: dict[str, object] = {
    "workclass": "Private", "fnlwgt": 0, "education": "HS-grad", "education_num": 9,
    "marital_status": "Never-married", "occupation": "Other-service",
    "relationship": "Not-in-family", "race": "White", "sex": "Male", "capital_gain": 0,
    "capital_loss": 0, "hours_per_week": 40, "native_country": "United-States",
}

# Inclusive request bounds (None = open side).
REQUEST_BOUNDS: dict[str, tuple[float | None, float | None]] = {
    "age": (17, 90), "fnlwgt": (0, None), "education_num": (1, 16),
    "capital_gain": (0, None), "capital_loss": (0, None), "hours_per_week": (1, 99),
}

CENSUS = FeatureSpec(
    numeric=("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"),
    categorical=("workclass", "education", "marital_status", "occupation", "relationship", "race",
                 "sex", "native_country"),
    label="income",
    raw_order=("age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
               "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
               "hours_per_week", "native_country", "income"),
    monitored=("age", "workclass", "education", "education_num", "marital_status", "occupation",
               "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week",
               "native_country"),
    allowed=CLEAN_VALUES,
    defaults=REQUEST_DEFAULTS,
    bounds=REQUEST_BOUNDS,
)

# Request fields in the order they are parsed and reported.
REQUEST_FIELDS: tuple[str, ...] = (
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
    "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week",
    "native_country",
)

# Replacement pools used to inject categorical drift.
DRIFT_POOLS: dict[str, tuple[str, ...]] = {
    "workclass": ("Self-emp-inc", "Federal-gov", "Self-emp-not-inc"),
    "education": ("Doctorate", "Prof-school", "Masters"),
    "marital_status": ("Divorced", "Separated", "Widowed"),
    "occupation": ("Farming-fishing", "Handlers-cleaners", "Other-service"),
    "relationship": ("Wife", "Other-relative", "Unmarried"),
    "race": ("Black", "Asian-Pac-Islander", "Amer-Indian-Eskimo"),
    "sex": ("Female",),
    "native_country": ("Mexico", "Philippines", "Germany"),
}

# Inclusive clamps applied after numeric perturbation.
PERTURB_CLAMPS: dict[str, tuple[int, int]] = {
    "age": (17, 90), "hours_per_week": (1, 99), "education_num": (1, 16),
}

# Serving latency histogram upper bounds in seconds, and their exposition labels.
LATENCY_BOUNDS: tuple[float, ...] = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5)
LATENCY_LABELS: tuple[str, ...] = ("0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1.0",
                                   "2.5", "+Inf")

MODEL_NAME = "income-classifier"
SHADOW_PREFIX = "shadow-"
STAGES: tuple[str, ...] = ("Production", "Staging", "Archived", "None")
