"""Stored SQL functions: typed expressions kept in the catalog and inlined by Catalyst.

They run inside whole-stage code generation like any built-in expression,
unlike Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Shout a text value: upper case by Unicode rules, then '!!!'; NULL stays NULL.
YELLING_BODY = "concat(upper(text), '!!!')"

# Price tiers, first true branch wins.
PRICE_TIER_BODY = """CASE
    WHEN price IS NULL THEN 'unknown'
    WHEN price >= 200 THEN 'premium'
    WHEN price >= 50 THEN 'standard'
    ELSE 'budget'
  END"""


def create_function(spark: SparkSession, name: str, params: str, returns: str,
                    body: str, replace: bool = True, temporary: bool = False) -> str:
    """``CREATE [OR REPLACE] [TEMPORARY] FUNCTION name(params) RETURNS type RETURN body``."""
    head = "CREATE OR REPLACE" if replace else "CREATE"
    kind = " TEMPORARY" if temporary else ""
    spark.sql(f"{head}{kind} FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return name


def create_yelling(spark: SparkSession, name: str = "yelling") -> str:
    return create_function(spark, name, "text STRING", "STRING", YELLING_BODY)


def create_price_tier(spark: SparkSession, name: str = "price_tier") -> str:
    return create_function(spark, name, "price DOUBLE", "STRING", PRICE_TIER_BODY)
