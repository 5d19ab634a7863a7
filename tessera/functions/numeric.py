"""Column expressions for logits: softmax and cross-entropy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def logsumexp3(z0: Column, z1: Column, z2: Column) -> Column:
    """``ln(e^z0 + e^z1 + e^z2)`` without overflow."""
    m = F.greatest(z0, z1, z2)
    return m + F.log(F.exp(z0 - m) + F.exp(z1 - m) + F.exp(z2 - m))


def softmax3(z: Column) -> Column:
    """Softmax of a three-element array, shifted by its maximum."""
    m = F.array_max(z)
    e = F.transform(z, lambda x: F.exp(x - m))
    s = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / s)
