"""Versioned tables on plain Parquet.

Stock Spark cannot replace a Parquet table that the same query reads, and its
overwrite is not atomic. A :class:`VersionedTable` therefore never modifies
data files. Data is written to new folders under ``<root>/data/``; a version
is a small manifest naming the data folders and files that make up the table,
and its schema. A change is committed by renaming a staged manifest folder to the next
version number (``v00000001`` ...), so:

* readers only ever see committed versions, never a mix of old and new rows;
* a failed job never reaches the rename and leaves the previous version current;
* earlier versions stay readable by number;
* an append or an insert-only merge writes only the new rows: the new manifest
  lists the old folders plus one new folder;
* a branch starts as a manifest pointing at its source's folders (no copy);
* updates, deletes and merges write the changed table to a new folder, and the
  new version lists that folder alone;
* a change names the version it was computed from, and is refused if another
  writer has committed since (``CommitConflict``).

Each manifest also holds the version's row of the audit log: the operation and
the row counts observed while the data was written (no extra pass over the
data). So no version can be without one.

Earlier versions can be retired, for instance because people whose rows they hold
asked to be erased. They can't be read any more, and data folders that no other
version or branch needs are removed, or named for removal if an earlier run made them.

Constraints stored with the table are checked inside every write; a violating
row aborts the job before the commit.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators.changes import ACTION
from riverbed.operators.quality import Constraint, constraint_violations, guard
from riverbed.session import (
    delete_own_path, list_dir, path_exists, read_text_file, rename_to_new, write_text_file,
)

_VERSION_RE = re.compile(r"^v(\d{8})$")
_WRITTEN_RE = re.compile(r"/data/[0-9a-f]{32}$")        # folders made by _write_part
_written_here: set[str] = set()                          # those of them that this process made


def _quoted(schema: T.StructType) -> list[str]:
    return [f"`{name}`" for name in schema.names]

AUDIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("operation", T.StringType()),
    T.StructField("num_updated", T.LongType()),
    T.StructField("num_inserted", T.LongType()),
    T.StructField("num_deleted", T.LongType()),
    T.StructField("num_output_rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


@dataclass
class Commit:
    version: int
    metrics: dict


class PublishRefused(RuntimeError):
    """A write was refused (constraint, schema or expectation); nothing changed."""


class CommitConflict(RuntimeError):
    """Another writer committed since the table was read; run the job again."""


class VersionRetired(LookupError):
    """The version was retired and can't be read any more."""


class VersionedTable:
    """A table whose versions are immutable manifests over Parquet folders under ``root``.

    ``name``, when given, is kept as a catalog view over the current version so
    that SQL users can query the table by name.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name

    # -- versions and manifests ---------------------------------------------
    def versions(self) -> list[int]:
        """Versions that can be read: all but the retired ones."""
        out = []
        for entry in list_dir(self.spark, self.root):
            m = _VERSION_RE.match(entry)
            if m and "manifest.json" in (files := list_dir(self.spark, f"{self.root}/{entry}")) and "retired" not in files:
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version(self) -> int | None:
        """Highest committed version: one listing, then manifests checked from the top down."""
        numbers = sorted((int(m.group(1)) for e in list_dir(self.spark, self.root)
                          if (m := _VERSION_RE.match(e))), reverse=True)
        for n in numbers:
            if path_exists(self.spark, f"{self.root}/v{n:08d}/manifest.json"):
                return n
        return None

    def exists(self) -> bool:
        return self.current_version() is not None

    def manifest(self, version: int | None = None) -> dict:
        if version is None:
            version = self.current_version()
            if version is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
        text = read_text_file(self.spark, f"{self.root}/v{version:08d}/manifest.json")
        if text is None:
            raise FileNotFoundError(f"version {version} of {self.root} does not exist")
        if path_exists(self.spark, f"{self.root}/v{version:08d}/retired"):
            raise VersionRetired(f"version {version} of {self.root} was retired")
        return json.loads(text)

    def schema(self, version: int | None = None) -> T.StructType:
        return T.StructType.fromJson(self.manifest(version)["schema"])

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of one version (the current one by default)."""
        m = self.manifest(version)
        schema = T.StructType.fromJson(m["schema"])
        # Adopted files may be partitioned by folder and need a read of their own.
        written = [p for p in m["parts"] if _WRITTEN_RE.search(p)]
        reads = [[p] for p in m["parts"] if p not in written] + ([written] if written else [])
        if not reads:
            return self.spark.createDataFrame([], schema)
        # A given schema makes folders written before a schema change read
        # back with NULL in the columns they lack.
        rows = [self.spark.read.schema(schema).parquet(*paths).select(*_quoted(schema)) for paths in reads]
        return reduce(DataFrame.unionByName, rows)

    def history(self) -> DataFrame:
        """The audit log, one row per committed version, oldest first; retired versions keep theirs."""
        if self.current_version() is None:
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        # One small row per version, so ordering it is cheap.
        return (self.spark.read.schema(T.StructType([T.StructField("audit", AUDIT_SCHEMA)]))
                .json(f"{self.root}/v*/manifest.json").select("audit.*").orderBy("version"))

    # -- constraints -------------------------------------------------------------
    def constraints(self) -> list[Constraint]:
        text = read_text_file(self.spark, f"{self.root}/constraints.json")
        return [Constraint(**c) for c in json.loads(text)] if text else []

    def add_constraint(self, constraint: Constraint) -> None:
        """Store a constraint after checking the current rows; refuse if any violates it."""
        if self.exists():
            bad = constraint_violations(self.read(), [constraint]).first()["violations"]
            if bad:
                raise PublishRefused(
                    f"{bad} existing rows violate constraint {constraint.name}")
        cons = [c for c in self.constraints() if c.name != constraint.name] + [constraint]
        write_text_file(self.spark, f"{self.root}/constraints.json",
                        json.dumps([{"name": c.name, "predicate": c.predicate} for c in cons]))

    # -- writing -------------------------------------------------------------------
    def publish(self, df: DataFrame, operation: str,
                counts: dict[str, Column] | None = None,
                fixed: dict[str, int] | None = None, based_on: int | None = None) -> Commit:
        """Replace the contents with ``df`` as the next version.

        ``based_on`` is the version that ``df`` was computed from; the commit is
        refused if it is no longer the current one.
        """
        part, schema, metrics = self._write_part(df, counts, fixed)
        return self._commit([part], schema, operation, metrics, based_on)

    def append(self, df: DataFrame, operation: str = "WRITE",
               counts: dict[str, Column] | None = None,
               fixed: dict[str, int] | None = None,
               schema: T.StructType | None = None, based_on: int | None = None) -> Commit:
        """Add the rows of ``df``; only the new rows are written.

        ``schema`` widens the table's schema (schema evolution); by default the
        rows must already have the table's schema. ``based_on`` is as in :meth:`publish`;
        by default the table may change until the append starts.
        """
        if not self.exists():
            return self.publish(df, operation, counts, fixed)
        version = self.current_version() if based_on is None else based_on
        current = self.manifest(version)
        table_schema = schema or T.StructType.fromJson(current["schema"])
        data_cols = [c for c in df.columns if not c.startswith("_rb_")]
        if data_cols != table_schema.fieldNames():
            raise PublishRefused(
                f"appended columns {data_cols} differ from the table's {table_schema.fieldNames()}")
        counts = dict(counts or {})
        counts.setdefault("num_inserted", F.count(F.lit(1)))
        counts.setdefault("num_output_rows", F.count(F.lit(1)))
        part, _, metrics = self._write_part(df, counts, fixed)
        return self._commit(current["parts"] + [part], table_schema, operation, metrics, version)

    def rewrite(self, df: DataFrame, operation: str, based_on: int) -> Commit:
        """Replace the files of version ``based_on`` by new ones with ``df``, which holds the same rows.

        Rows that were appended meanwhile stay; after any other change the commit is refused.
        """
        part, _, metrics = self._write_part(df, None, None)
        old = self.manifest(based_on)["parts"]
        while True:
            version = self.current_version()
            now = self.manifest(version)
            if now["parts"][:len(old)] != old:
                raise CommitConflict(f"the files of version {based_on} of {self.root} were replaced by another writer")
            try:
                return self._commit([part, *now["parts"][len(old):]], T.StructType.fromJson(now["schema"]), operation,
                                    metrics, version)
            except CommitConflict:                              # another append came first
                continue

    def adopt(self, paths: list[str] | str, operation: str = "CREATE") -> Commit:
        """Make existing Parquet files the next version without copying them.

        The files are referenced, never modified or removed; they must stay
        unchanged for as long as that version is read. The row count in the
        audit comes from the Parquet footers.
        """
        paths = [paths] if isinstance(paths, str) else list(paths)
        df = self.spark.read.parquet(*paths)
        count = df.count()
        return self._commit(paths, df.schema, operation,
                            {"num_inserted": count, "num_output_rows": count})

    def commit_parts(self, parts: list[str], schema: T.StructType, operation: str,
                     metrics: dict | None = None) -> Commit:
        """Commit a version made of existing data folders (e.g. a zero-copy branch)."""
        return self._commit(parts, schema, operation, metrics or {})

    def _write_part(self, df: DataFrame, counts: dict[str, Column] | None,
                    fixed: dict[str, int] | None) -> tuple[str, T.StructType, dict]:
        counts = dict(counts or {})
        if "num_output_rows" not in counts and "num_output_rows" not in (fixed or {}):
            counts["num_output_rows"] = F.count(F.lit(1))
        obs = Observation(f"write_{uuid.uuid4().hex[:8]}")
        observed = df.observe(obs, *[c.alias(k) for k, c in counts.items()])
        if ACTION in df.columns:
            observed = observed.filter(F.col(ACTION) != "delete")
        observed = observed.drop(*[c for c in df.columns if c.startswith("_rb_")])
        observed = guard(observed, self.constraints())
        part = f"{self.root}/data/{uuid.uuid4().hex}"
        _written_here.add(part)
        observed.write.mode("errorifexists").parquet(part)
        metrics = {k: int(v or 0) for k, v in obs.get.items()}
        metrics.update(fixed or {})
        return part, observed.schema, metrics

    def _commit(self, parts: list[str], schema: T.StructType, operation: str,
                metrics: dict, based_on: int | None = None) -> Commit:
        current = self.current_version()
        if based_on is not None and based_on != current:
            raise CommitConflict(f"{self.root} was at version {based_on} when it was read, now at {current}")
        staging = f"{self.root}/_staging-{uuid.uuid4().hex}"
        version = 0 if current is None else current + 1
        manifest = {"parts": parts, "schema": json.loads(schema.json()), "audit": self._audit_row(version, operation, metrics)}
        write_text_file(self.spark, f"{staging}/manifest.json", json.dumps(manifest))
        # The rename is the commit: it fails if another writer took the number.
        if not rename_to_new(self.spark, staging, f"{self.root}/v{version:08d}"):
            raise CommitConflict(f"version {version} of {self.root} was committed by another writer")
        self._repoint_view()
        return Commit(version, metrics)

    @staticmethod
    def _audit_row(version: int, operation: str, metrics: dict) -> dict:
        updated, inserted = metrics.get("num_updated", 0), metrics.get("num_inserted", 0)
        return {"version": version, "operation": operation, "num_updated": updated, "num_inserted": inserted,
                "num_deleted": metrics.get("num_deleted", 0),
                "num_output_rows": metrics.get("num_output_rows", updated + inserted),
                "committed_at": _dt.datetime.now(_dt.timezone.utc).isoformat()}

    def _repoint_view(self) -> None:
        """Point the session view ``name`` at the current version."""
        if self.name:
            self.read().createOrReplaceTempView(self.name)

    # -- derived tables -------------------------------------------------------------
    def branch(self, root: str, name: str | None = None) -> "VersionedTable":
        """A zero-copy working branch starting at this table's current version.

        Version 0 of the branch lists the source's data folders; changes made
        on the branch are written under the branch's own root, so the source
        never sees them.
        """
        target = VersionedTable(self.spark, root, name)
        # Noted first, so that this table never retires folders that a branch is about to list.
        write_text_file(self.spark, f"{self.root}/_branches/{uuid.uuid4().hex}", target.root)
        m = self.manifest()
        target.commit_parts(list(m["parts"]), T.StructType.fromJson(m["schema"]), "BRANCH")
        return target

    def branches(self) -> list["VersionedTable"]:
        """The branches that were started from this table."""
        notes = list_dir(self.spark, f"{self.root}/_branches")
        roots = {read_text_file(self.spark, f"{self.root}/_branches/{note}") for note in notes if not note.startswith(".")}
        return [VersionedTable(self.spark, root) for root in sorted(roots)]

    # -- retiring versions ------------------------------------------------------------
    def needed_folders(self) -> set[str]:
        """Data folders that a readable version of this table or of its branches is made of."""
        own = {part for version in self.versions() for part in self.manifest(version)["parts"]}
        return own.union(*(branch.needed_folders() for branch in self.branches()))

    def retire(self, before: int | None = None) -> "Retired":
        """Make the versions below ``before`` (by default the current one) unreadable, and drop data only they have.

        Folders that this process wrote are removed. Folders of earlier runs and adopted files are
        returned in ``left``, for whoever looks after the storage to remove, and those that a
        branch still reads in ``held``. What a branch took over from its source is the source's to
        retire, after the branch. Calling it again, also after a stop, finishes the work.
        """
        before = self.current_version() if before is None else before
        if before is None or before > self.current_version():
            raise ValueError(f"{self.root} has no version {before} to keep")
        closed = []
        for version in self.versions():
            if version < before:
                write_text_file(self.spark, f"{self.root}/v{version:08d}/retired", "")
                closed.append(version)
        retired_parts, inherited = set(), set()
        for version in range(before):
            text = read_text_file(self.spark, f"{self.root}/v{version:08d}/manifest.json")
            if text:
                manifest = json.loads(text)
                retired_parts.update(manifest["parts"])
                inherited.update(manifest["parts"] if manifest["audit"]["operation"] == "BRANCH" else [])
        retired_parts -= inherited
        own = {part for version in self.versions() for part in self.manifest(version)["parts"]}
        held = (retired_parts & self.needed_folders()) - own
        unused = {part for part in retired_parts - own - held if path_exists(self.spark, part)}
        for part in unused & _written_here:
            delete_own_path(self.spark, part)
        return Retired(closed, sorted(unused - _written_here), sorted(held))


@dataclass
class Retired:
    """Versions that were closed, folders left for others to remove, and folders that branches still need."""

    versions: list[int]
    left: list[str]
    held: list[str]


def fingerprint(df: DataFrame) -> tuple:
    """Order-independent fingerprint of a bag of rows: count and two 64-bit hash sums.

    One aggregation with no shuffle of the rows themselves (partial sums are
    combined), so comparing two large tables costs one scan of each. Sums are
    taken as decimals, so they never overflow.
    """
    cols = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]   # the hash skips NULL
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("riverbed"), *cols).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("a"), F.sum(h2).alias("b")).first()
    return int(row["n"]), row["a"], row["b"]


def sync_copy(source: DataFrame, target: VersionedTable) -> Commit | None:
    """Bring an independent copy up to date with ``source``.

    Commits a new version only when the contents differ as bags of rows, so a
    rerun on an unchanged source writes nothing. The comparison uses schema
    and :func:`fingerprint` (two 64-bit hash sums and a count), one scan of
    each side instead of shuffling both tables. Returns None when nothing was
    committed.
    """
    if target.exists():
        current = target.read()
        if current.dtypes == source.dtypes and fingerprint(current) == fingerprint(source):
            return None
        return target.publish(source, "COPY")
    return target.publish(source, "CREATE")
