"""Membership-club analytics on Spark.

Reports, bulk validated writes, attendance processing, streaming jobs and
data-quality checks for a sports club's tables, all expressed as Spark
DataFrame plans.
"""

__version__ = "0.1.0"
