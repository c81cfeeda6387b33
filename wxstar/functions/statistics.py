"""Statistical functions as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of a rational approximation to the error function; its error is below 1.5e-7.
ERF_T = 0.3275911
ERF_TERMS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def two_sided_p(z: Column) -> Column:
    """The probability that a standard normal value is at least as far from 0 as ``z``."""
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1 / (1 + ERF_T * x)
    total = F.lit(0.0)
    for term in reversed(ERF_TERMS):
        total = (total + term) * t
    return total * F.exp(-x * x)
