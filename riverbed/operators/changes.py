"""Row-level changes as DataFrame transformations: update, delete and merge.

Each function returns the table's complete new contents plus a bookkeeping
column ``_rb_action`` ('keep', 'update', 'delete', 'insert'), so that
:meth:`VersionedTable.publish` can count the affected rows while it writes.
Use :func:`apply_changes` to drop deleted rows and the bookkeeping column when
only the data is wanted.

Semantics follow SQL ``UPDATE``/``DELETE``/``MERGE``: a NULL predicate is not
true, so it leaves a row alone; every assignment sees the old row; in a merge
the first true clause wins, NULL keys never match, and several source rows
matching one target row with a matched clause is an error.

Scale: a merge is a left join of target to source (matched and untouched
rows) plus a left anti join of source to those of its keys that the target has
(inserts).
Both joins keep the large target on the streamed side, where adaptive skew
handling can split a hot key; the key set is pre-aggregated before it is
shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.session import new_work_dir

ACTION = "_rb_action"


def _expr(c: Column | str) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def _is_true(c: Column | str | None) -> Column:
    return F.lit(True) if c is None else F.coalesce(_expr(c), F.lit(False))


def update(df: DataFrame, assignments: dict[str, Column | str],
           where: Column | str | None = None) -> DataFrame:
    """``UPDATE t SET c = e WHERE p``: one projection, every expression sees the old row."""
    hit = _is_true(where)
    cols = []
    for name, dtype in df.dtypes:
        if name == ACTION:
            continue
        if name in assignments:
            new = _expr(assignments[name])
            cols.append(F.when(hit, new).otherwise(F.col(name))
                        .cast(dtype).alias(name))
        else:
            cols.append(F.col(name))
    prior = F.col(ACTION) if ACTION in df.columns else F.lit("keep")
    cols.append(F.when(hit, F.lit("update")).otherwise(prior).alias(ACTION))
    return df.select(*cols)


def delete(df: DataFrame, where: Column | str | None = None) -> DataFrame:
    """``DELETE FROM t [WHERE p]``: rows where ``p`` is true are tagged deleted."""
    hit = _is_true(where)
    prior = F.col(ACTION) if ACTION in df.columns else F.lit("keep")
    return df.withColumn(ACTION, F.when(hit, F.lit("delete")).otherwise(prior))


@dataclass
class WhenMatched:
    """A ``WHEN MATCHED [AND cond] THEN UPDATE SET ... | DELETE`` clause.

    ``condition`` and the values of ``assignments`` are SQL expressions or
    Columns over ``t.<col>`` (target) and ``s.<col>`` (source). ``assignments``
    of ``"*"`` sets every target column from the source column of that name.
    """
    action: str = "update"
    condition: Column | str | None = None
    assignments: dict[str, Column | str] | str = "*"


@dataclass
class WhenNotMatched:
    """A ``WHEN NOT MATCHED [AND cond] THEN INSERT`` clause over ``s.<col>``.

    ``values`` of ``"*"`` inserts the source columns named like the target's;
    target columns missing from ``values`` get NULL.
    """
    condition: Column | str | None = None
    values: dict[str, Column | str] | str = "*"


@dataclass
class MergeSpec:
    on: list[str] | dict[str, str]
    matched: list[WhenMatched] = field(default_factory=list)
    not_matched: list[WhenNotMatched] = field(default_factory=list)


class AmbiguousMerge(ValueError):
    """Several source rows match the same target row."""


def _key_pairs(on: list[str] | dict[str, str]) -> list[tuple[str, str]]:
    if isinstance(on, dict):
        return list(on.items())
    return [(k, k) for k in on]


def _check_unambiguous(target: DataFrame, source: DataFrame,
                       pairs: list[tuple[str, str]]) -> None:
    """Fail when a target key is matched by more than one source row.

    Counts source rows per key with a partial (map-side) aggregate, then keeps
    the repeated keys that exist in the target; only key columns are read.
    """
    skeys = [s for _, s in pairs]
    repeated = (source.select(*skeys).groupBy(*skeys).count()
                .filter(F.col("count") > 1).drop("count"))
    # Usually the source keys are unique: then the target is never read here.
    if repeated.isEmpty():
        return
    tkeys = target.select(*[F.col(t).alias(s) for t, s in pairs]).distinct()
    hit = repeated.join(tkeys, skeys, "left_semi")
    if not hit.isEmpty():
        example = hit.first()
        raise AmbiguousMerge(
            f"several source rows match one target row, e.g. key {tuple(example)}")


def merge(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """``MERGE INTO target USING source ON keys WHEN ...``.

    Returns the complete new contents with ``_rb_action``; the result has the
    target's columns and types.
    """
    pairs = _key_pairs(spec.on)
    tcols = [c for c in target.columns if c != ACTION]
    ttypes = dict(target.dtypes)
    t = target.select(*tcols).alias("t")
    s = source.alias("s")
    cond = None
    for tk, sk in pairs:
        c = F.col(f"t.{tk}") == F.col(f"s.{sk}")
        cond = c if cond is None else cond & c
    parts = []

    if spec.matched:
        _check_unambiguous(target, source, pairs)
        marked = s.select(F.lit(True).alias("_rb_src"), *[F.col(f"s.{c}") for c in source.columns]).alias("s")
        joined = t.join(marked, cond, "left")
        is_match = F.col("s._rb_src").isNotNull()
        action = F.lit("keep")
        values = {c: F.col(f"t.{c}") for c in tcols}
        # Build from the last clause backwards so that the first true one wins.
        for clause in reversed(spec.matched):
            fires = is_match & _is_true(clause.condition)
            if clause.action == "delete":
                action = F.when(fires, F.lit("delete")).otherwise(action)
                continue
            assigns = clause.assignments
            if assigns == "*":
                assigns = {c: F.col(f"s.{c}") for c in tcols if c in source.columns}
            action = F.when(fires, F.lit("update")).otherwise(action)
            for c in tcols:
                if c in assigns:
                    values[c] = F.when(fires, _expr(assigns[c]).cast(ttypes[c])).otherwise(values[c])
        parts.append(joined.select(*[values[c].cast(ttypes[c]).alias(c) for c in tcols],
                                   action.alias(ACTION)))
    else:
        parts.append(t.select(*[F.col(f"t.{c}") for c in tcols], F.lit("keep").alias(ACTION)))

    if spec.not_matched:
        # Only target keys that occur in the source matter; a small source is broadcast to find them.
        names = [tk for tk, _ in pairs]
        skeys = source.select(*[F.col(sk).alias(tk) for tk, sk in pairs]).distinct()
        tkeys = target.select(*names).join(skeys, names, "left_semi").distinct().alias("t")
        unmatched = s.join(tkeys, cond, "left_anti")
        chosen = F.lit(None).cast("int")
        for i, clause in reversed(list(enumerate(spec.not_matched))):
            chosen = F.when(_is_true(clause.condition), F.lit(i)).otherwise(chosen)
        unmatched = unmatched.withColumn("_rb_clause", chosen).filter(F.col("_rb_clause").isNotNull())
        values = {}
        for c in tcols:
            v = F.lit(None).cast(ttypes[c])
            for i, clause in reversed(list(enumerate(spec.not_matched))):
                vals = clause.values
                if vals == "*":
                    vals = {x: F.col(x) for x in tcols if x in source.columns}
                if c in vals:
                    v = F.when(F.col("_rb_clause") == i, _expr(vals[c]).cast(ttypes[c])).otherwise(v)
            values[c] = v
        parts.append(unmatched.select(*[values[c].cast(ttypes[c]).alias(c) for c in tcols],
                                      F.lit("insert").alias(ACTION)))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_counts() -> dict[str, Column]:
    """Audit expressions for a merged or changed DataFrame with ``_rb_action``."""
    a = F.col(ACTION)
    return {
        "num_updated": F.count_if(a == "update"),
        "num_inserted": F.count_if(a == "insert"),
        "num_deleted": F.count_if(a == "delete"),
        "num_output_rows": F.count_if(a.isin("update", "insert")),
    }


def apply_changes(df: DataFrame) -> DataFrame:
    """Drop deleted rows and the bookkeeping column: the plain new contents."""
    if ACTION not in df.columns:
        return df
    return df.filter(F.col(ACTION) != "delete").drop(ACTION)


def publish_changes(table, df: DataFrame, operation: str, based_on: int):
    """Commit changed contents to a :class:`VersionedTable`, counting the changes.

    The counts are observed over all rows, deleted ones included, while the
    write itself keeps only the surviving rows. ``based_on`` is the version
    that was changed.
    """
    return table.publish(df, operation, counts=merge_counts(), based_on=based_on)


def merge_into(table, source: DataFrame, spec: MergeSpec, operation: str = "MERGE"):
    """Run a merge against the current version of ``table`` and commit the result.

    The source is computed once, into the job's shared folder, which also tells
    Spark its size. A merge with only ``WHEN NOT MATCHED`` clauses appends just
    the inserted rows; any other writes the changed table to a new folder.
    """
    spark, version = table.spark, table.current_version()
    folder = new_work_dir(spark, "merge_source")
    source.write.parquet(folder)
    source = spark.read.schema(source.schema).parquet(folder)
    target = table.read(version)
    if not spec.matched:
        inserts = merge(target, source, spec).filter(F.col(ACTION) == "insert")
        return table.append(inserts, operation, counts={
            "num_inserted": F.count(F.lit(1)), "num_output_rows": F.count(F.lit(1))}, based_on=version)
    return publish_changes(table, merge(target, source, spec), operation, version)


def delete_from(table, where: Column | str):
    """``DELETE FROM table WHERE p`` as the table's next version."""
    version = table.current_version()
    return publish_changes(table, delete(table.read(version), where), "DELETE", version)


def update_table(table, assignments: dict[str, Column | str], where: Column | str):
    """``UPDATE table SET ... WHERE p`` as the table's next version."""
    version = table.current_version()
    return publish_changes(table, update(table.read(version), assignments, where), "UPDATE", version)
