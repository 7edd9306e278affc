"""Subscription-data warehouse on Spark.

Loads delivered subscriber files through raw (bronze), cleaned (silver) and
star-schema (gold) layers with repeatable, last-line-wins upserts and stable
surrogate keys, checks the result, and reports revenue, plan popularity,
household-sharing potential and viewing by segment.  Everything runs as
DataFrame / Spark SQL plans; nothing passes through the driver.
"""

__all__ = ["schemas", "constants"]
