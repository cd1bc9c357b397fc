"""Data quality: rules with actions, constraints, profiles, dedupe and key checks.

A rule is a named predicate with an action:

* ``warn``  - keep violating rows, count them;
* ``drop``  - remove violating rows, count them;
* ``fail``  - abort the write on the first violating row.

A NULL predicate result is a violation (rules read like ``WHERE``). Counting is
done with aggregate expressions evaluated in the same pass as the write
(:func:`rule_counts` / ``DataFrame.observe``), and ``fail`` uses
``raise_error`` inside the plan, so the failing job never commits its output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str | Column
    action: str = "warn"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"unknown rule action {self.action!r}")

    def holds(self) -> Column:
        """True when the row satisfies the rule; NULL counts as a violation."""
        p = F.expr(self.predicate) if isinstance(self.predicate, str) else self.predicate
        return F.coalesce(p, F.lit(False))


class ExpectationFailed(RuntimeError):
    """A ``fail`` rule was violated; nothing was published."""


def _stack(aggregated: DataFrame, rules: list[Rule], checked: str,
           per_rule: list[tuple[str, str]]) -> DataFrame:
    """Turn one wide row of counts into one row per rule (no shuffle: one row)."""
    rows = []
    for i, r in enumerate(rules):
        fields = [F.lit(r.name).alias("rule"), F.lit(r.action).alias("action")]
        fields += [F.col(f"{src}_{i}").alias(dst) for src, dst in per_rule]
        if checked:
            fields.insert(2, F.col(checked).alias("checked"))
        rows.append(F.struct(*fields))
    return aggregated.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rule, action, checked, passed, failed (one aggregate pass)."""
    aggs = [F.count(F.lit(1)).alias("_checked")]
    for i, r in enumerate(rules):
        aggs.append(F.count_if(r.holds()).alias(f"passed_{i}"))
        aggs.append(F.count_if(~r.holds()).alias(f"failed_{i}"))
    wide = df.agg(*aggs)
    return _stack(wide, rules, "_checked", [("passed", "passed"), ("failed", "failed")])


def observed_counts(rules: list[Rule]) -> list[Column]:
    """Aggregate expressions to pass to ``DataFrame.observe`` for these rules."""
    out = [F.count(F.lit(1)).alias("checked")]
    out += [F.count_if(~r.holds()).alias(f"failed:{r.name}") for r in rules]
    return out


def enforce(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Apply the rule actions lazily: drop rows failing ``drop`` rules, abort on ``fail``."""
    out = df
    for r in rules:
        if r.action == "fail":
            out = out.filter(F.when(~r.holds(), F.raise_error(
                F.lit(f"expectation '{r.name}' violated"))).otherwise(F.lit(True)))
    keep = None
    for r in rules:
        if r.action == "drop":
            keep = r.holds() if keep is None else keep & r.holds()
    return out if keep is None else out.filter(keep)


def report_from_observation(rules: list[Rule], observed: dict, spark) -> DataFrame:
    """Small per-rule report built from observed metrics (one row per rule)."""
    checked = int(observed.get("checked", 0))
    rows = [(r.name, r.action, checked, int(observed.get(f"failed:{r.name}", 0)))
            for r in rules]
    return spark.createDataFrame(
        rows, "rule string, action string, checked bigint, failed bigint")


# -- constraints ----------------------------------------------------------------

@dataclass(frozen=True)
class Constraint:
    """A CHECK-style constraint; unlike SQL CHECK, a NULL result is a violation."""
    name: str
    predicate: str

    def holds(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def constraint_violations(df: DataFrame, constraints: list[Constraint]) -> DataFrame:
    """One row per constraint: constraint_name, violations (one aggregate pass)."""
    wide = df.agg(*[F.count_if(~c.holds()).alias(f"v_{i}") for i, c in enumerate(constraints)])
    rows = [F.struct(F.lit(c.name).alias("constraint_name"),
                     F.col(f"v_{i}").cast("bigint").alias("violations"))
            for i, c in enumerate(constraints)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def guard(df: DataFrame, constraints: list[Constraint]) -> DataFrame:
    """Rows of ``df``, with the job aborting on the first row violating a constraint."""
    out = df
    for c in constraints:
        out = out.filter(F.when(~c.holds(), F.raise_error(
            F.lit(f"CHECK constraint {c.name} ({c.predicate}) violated"))).otherwise(F.lit(True)))
    return out


# -- profiling, dedupe and key checks ----------------------------------------------

def profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: non-NULL count, NULL count and distinct non-NULL values.

    A final row ``'*'`` holds all rows, all-NULL rows and distinct whole rows
    (NULL equal to NULL). Computed in one aggregation.
    """
    cols = cols or df.columns
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"nn_{i}"),
                 F.count_distinct(F.col(c)).alias(f"d_{i}")]
    all_null = None
    for c in df.columns:
        t = F.col(c).isNull()
        all_null = t if all_null is None else all_null & t
    aggs += [F.count_if(all_null).alias("_allnull"),
             F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("_rows")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.col(f"nn_{i}").cast("bigint").alias("non_null"),
                     (F.col("_n") - F.col(f"nn_{i}")).cast("bigint").alias("nulls"),
                     F.col(f"d_{i}").cast("bigint").alias("distinct_values"))
            for i, c in enumerate(cols)]
    rows.append(F.struct(F.lit("*").alias("column_name"),
                         F.col("_n").cast("bigint").alias("non_null"),
                         F.col("_allnull").cast("bigint").alias("nulls"),
                         F.col("_rows").cast("bigint").alias("distinct_values")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def dedupe(df: DataFrame, keys: list[str], required: list[str] | None = None) -> DataFrame:
    """One row per key: drop rows with NULL ``required`` columns, then ``max`` of each other column.

    Each column is reduced separately, so a result row may combine values
    from several input rows. ``max`` is combinable, so a hot key is reduced
    map-side before the shuffle.
    """
    out = df
    for c in required or []:
        out = out.filter(F.col(c).isNotNull())
    others = [c for c in df.columns if c not in keys]
    return out.groupBy(*keys).agg(*[F.max(c).alias(c) for c in others]).select(*df.columns)


def key_checks(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row: is ``key`` unique, and does each non-NULL ``value`` occur on at most one row.

    Both are NULL when ``df`` is empty. Uses two partial aggregates and a
    union, so neither check holds a whole group in one task.
    """
    by_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("k").alias("kind"), "n")
    by_value = (df.filter(F.col(value).isNotNull()).groupBy(value)
                .agg(F.count(F.lit(1)).alias("n")).select(F.lit("v").alias("kind"), "n"))
    agg = by_key.unionByName(by_value).agg(
        F.max(F.when(F.col("kind") == "k", F.col("n"))).alias("max_k"),
        F.max(F.when(F.col("kind") == "v", F.col("n"))).alias("max_v"),
        F.count_if(F.col("kind") == "k").alias("groups"))
    empty = F.col("groups") == 0
    return agg.select(
        F.when(empty, F.lit(None).cast("boolean")).otherwise(F.col("max_k") <= 1).alias("unique_key"),
        F.when(empty, F.lit(None).cast("boolean"))
         .otherwise(F.coalesce(F.col("max_v") <= 1, F.lit(True))).alias("at_most_one"))
