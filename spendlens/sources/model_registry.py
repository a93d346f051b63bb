"""A registry of trained models: every version with its scores, of which one is active.

The registry is a small table, one row per model version.  Each registration
writes it anew to the next ``revision=<n>`` folder, so earlier states stay
readable and nothing is changed in place.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = (
    "name string, version int, algorithm string, accuracy double, f1 double, n_train bigint, path string, "
    "registered_at timestamp_ntz, is_active boolean"
)


@dataclass
class TrainedModel:
    """What the registry records of a model; ``path`` is null for one that was not saved."""

    name: str
    algorithm: str
    accuracy: float
    f1: float
    n_train: int
    path: str | None
    is_active: bool
