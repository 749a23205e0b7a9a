"""The scoring input contract as column expressions.

A record is scored only when every field passes; `violations` names each
failing field in model order, so rejected rows carry their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitflow.functions.features import is_finite
from admitflow.presets import DEFAULT_CONTRACT, ScoringContract


def field_fails(name: str, contract: ScoringContract = DEFAULT_CONTRACT) -> Column:
    """True when field `name` breaks the contract (never null)."""
    value = F.col(name).cast("double")
    bad = ~is_finite(value)
    for field, low, high in contract.ranges:
        if field == name:
            if low is not None:
                bad = bad | (value < F.lit(low))
            if high is not None:
                bad = bad | (value > F.lit(high))
    if name in contract.whole:
        bad = bad | (F.rint(value) != value)
    if name in contract.flags:
        bad = bad | ~value.isin(0.0, 1.0)
    return F.coalesce(bad, F.lit(True))


def violations(contract: ScoringContract = DEFAULT_CONTRACT) -> Column:
    """Array of the failing field names, in model order; empty when valid."""
    return F.array_compact(
        F.array(*[F.when(field_fails(f, contract), F.lit(f)) for f in contract.features])
    )


def is_valid(contract: ScoringContract = DEFAULT_CONTRACT) -> Column:
    """True when no field fails; cheaper than testing `violations` for emptiness."""
    ok = F.lit(True)
    for f in contract.features:
        ok = ok & ~field_fails(f, contract)
    return ok
