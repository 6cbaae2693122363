"""Two-sided p-values computed with the Commons Math library bundled with Spark.

These expressions run once per test rather than per input row, so reflection overhead is negligible.
No Python worker is required.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    qualified_name = F.lit(f"{SPECIAL_FUNCTIONS_PACKAGE}.{class_name}")
    return F.try_reflect(qualified_name, F.lit(method_name), *args).cast("double")


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value for ``z`` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def student_p_value(t: Column, df: Column) -> Column:
    """Return the two-sided p-value for Student's t with ``df`` degrees of freedom.

    Uses the regularized incomplete beta function. For small ``|t|``, the complementary form avoids
    the loss of precision that occurs when df / (df + t^2) is close to 1.
    """
    half = F.lit(0.5)
    p_tails = _call_special_function(
        "Beta", "regularizedBeta", df / (df + t * t), df / 2, half
    )
    p_center = _call_special_function(
        "Beta", "regularizedBeta", t * t / (df + t * t), half, df / 2
    )
    return F.when(F.abs(t) < 1, 1 - p_center).when(F.abs(t) >= 1, p_tails)
