"""Estimate detailed breakdowns when only totals are reported, on Spark.

Weighted rates from survey microdata, category rates pooled from the
regions that report detail, allocation of each region's weekly total over
its categories so the parts add up, and impact tables by category and by
region. The motivating case is estimating lost employer health coverage
from unemployment claims.
"""

from apportion.config import DEFAULT, Preset

__all__ = ["DEFAULT", "Preset"]
