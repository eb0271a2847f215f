"""Arrow-batched UDFs for the few steps Spark has no built-in for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from creditlens.functions.distributions import t_two_sided_p


@F.pandas_udf(DoubleType())
def t_test_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided p-value of Student's t; used on aggregated pair rows."""
    out = [None if (a is None or b is None or pd.isna(a) or pd.isna(b) or b <= 0)
           else t_two_sided_p(float(a), float(b)) for a, b in zip(t, df)]
    return pd.Series(out, dtype="float64")
