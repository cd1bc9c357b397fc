"""Find secrets in texts and remove false positives with a random forest.

A pattern finds every long run of key-like characters, most of which are long words, file
names or numbers, and whatever is assigned to a word like "password", however short. A forest trained on labelled findings then judges each by its length, the
changes between kinds of characters, how much of it reads like dictionary words, its path
and the words around it. Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.operators.components import stored
from riverbed.session import new_work_dir

#: What follows a credential word and = or : in any characters; a glance at the sign before it saves most positions the search.
ASSIGNED = (r"""(?<=[=:"'\x20])(?<=(?i:password|passwd|passphrase|pwd|token|secret|key|auth)["']?\x20{0,2}[=:]\x20{0,2}["']?)"""
            r"""(?![=:"'\x20])[^\s"'<>,;]{6,}+""")
#: Key-like runs: letters, digits and the signs of base64 and of identifiers.
CANDIDATE = r"(?:" + ASSIGNED + r"|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2})"
#: Marks the edges of a candidate while a text is taken apart.
OPEN, CLOSE = "\u0001", "\u0002"
#: Characters of text kept on each side of a candidate.
CONTEXT = 40
CREDENTIAL_WORD = r"(?i)(pass(word|wd|phrase)?|token|secret|api.?key|access.?key|credential|auth|bearer|private)\W*$"
SAMPLE_PATH = r"(?i)(test|example|sample|fixture|mock|doc|readme)"
#: Labelled findings that the forest is trained on, about.
TRAINING_ROWS = 20_000
FEATURES = ["length", "changes", "digits", "uppers", "covered", "named", "assigned", "quoted", "sample_path",
            "prose_after"]


def find_candidates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    path_col: str | None = "source") -> DataFrame:
    """(id, finding, value, before, after, path) of every candidate; ``finding`` numbers a document's from 1.

    Whole texts are searched. NULL and empty texts have no candidate; a NULL path counts as empty.
    """
    path = F.col(path_col).cast("string") if path_col else F.lit("")
    text = F.translate(F.col(text_col), OPEN + CLOSE, "  ")
    parts = (docs.where(F.col(text_col).rlike(CANDIDATE))
             .select(F.col(id_col).alias("id"), F.coalesce(path, F.lit("")).alias("path"),
                     F.split(F.regexp_replace(text, f"({CANDIDATE})", f"{OPEN}$1{CLOSE}"), OPEN).alias("parts")))

    def finding(at: Column) -> Column:
        part, previous = F.col("parts")[at], F.col("parts")[at - 1]
        return F.struct(at.alias("finding"), F.substring_index(part, CLOSE, 1).alias("value"),
                        F.translate(F.right(previous, F.lit(CONTEXT)), CLOSE, " ").alias("before"),
                        F.left(F.substring_index(part, CLOSE, -1), F.lit(CONTEXT)).alias("after"))

    found = F.transform(F.sequence(F.lit(1), F.size("parts") - 1), finding)
    return parts.where(F.size("parts") > 1).select("id", "path", F.explode(found).alias("f")).select(
        "id", "f.finding", "f.value", "f.before", "f.after", "path")


def trigrams(text: Column) -> Column:
    """All runs of three characters, in time that grows with the length alone."""
    chars = F.split(text, "")
    joined = chars
    for ahead in (2, 3):
        joined = F.zip_with(joined, F.slice(chars, ahead, F.greatest(F.size(chars), F.lit(0))), lambda a, b: F.concat(a, b))
    return F.filter(joined, lambda piece: F.length(piece) == 3)


def dictionary_of(findings: DataFrame) -> DataFrame:
    """Three-letter pieces of the words around findings; there are at most 26 ** 3."""
    words = F.split(F.lower(F.concat_ws(" ", F.regexp_replace("before", r"^\S*", ""),
                                        F.regexp_replace("after", r"\S*$", ""))), "[^a-z]+")
    return (findings.select(F.explode(words).alias("word")).select(F.explode(trigrams(F.col("word"))).alias("piece"))
            .distinct())


def with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the forest's inputs to findings; ``dictionary`` has the pieces of known words."""
    keys = [F.col("id").alias("own_id"), F.col("finding").alias("own_finding")]
    pieces = findings.select(*keys, F.explode(trigrams(F.lower("value"))).alias("piece"))
    known = F.broadcast(dictionary.select("piece", F.lit(1.0).alias("known")))          # at most 26 ** 3 rows
    covered = (pieces.join(known, "piece", "left").groupBy("own_id", "own_finding")
               .agg(F.avg(F.coalesce("known", F.lit(0.0))).alias("covered")))
    value, length = F.col("value"), F.length("value")
    flag = lambda text, pattern: F.col(text).rlike(pattern).cast("double")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    own = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("finding") == F.col("own_finding"))      # an id may be NULL
    return findings.join(covered, own).drop("own_id", "own_finding").withColumns({
        "length": F.least(length, F.lit(200)).cast("double"),
        "changes": share("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[+/_-])(?=[^+/_-])"),
        "digits": share("[0-9]"), "uppers": share("[A-Z]"),
        "named": flag("before", CREDENTIAL_WORD), "assigned": flag("before", r"[=:]\s*[\"']?$"),
        "quoted": flag("before", "[\"'`]$"), "sample_path": flag("path", SAMPLE_PATH),
        "prose_after": flag("after", r"^[,.]?\s+[a-zA-Z]"),
    })


@dataclass(frozen=True)
class SecretModel:
    dictionary: DataFrame
    forest: RandomForestClassificationModel


def fit(labelled: DataFrame, *, trees: int = 20, depth: int = 6, rows: int = TRAINING_ROWS, seed: int = 7) -> SecretModel:
    """Train on findings with a ``label`` (1: a secret, 0: a false positive).

    About ``rows`` of them are drawn by a hash of their ids. Rows with a NULL label teach nothing.
    """
    labelled = labelled.where("label IS NOT NULL")
    share = min(1.0, rows / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("id", "finding"), F.lit(1 << 20)) < int(share * (1 << 20)))
    folder = new_work_dir(labelled.sparkSession, "secret_model")
    drawn = stored(drawn, f"{folder}/labelled")
    dictionary = stored(dictionary_of(drawn), f"{folder}/dictionary")
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(drawn, dictionary))
    trainer = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.8)
    forest = trainer.fit(ready.select("features", F.col("label").cast("double").alias("label")))
    # A fitted model holds its training session, which may be unfit to be sent to tasks; a stored one doesn't.
    forest.save(f"{folder}/forest")
    return SecretModel(dictionary, RandomForestClassificationModel.load(f"{folder}/forest"))


def scan(findings: DataFrame, model: SecretModel, *, threshold: float = 0.5) -> DataFrame:
    """The findings that the forest takes for secrets, with their ``score``; false positives go.

    An empty table gives no rows. The columns are those of ``find_candidates``, without the
    context, and ``score``.
    """
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        with_features(findings, model.dictionary))
    judged = model.forest.transform(ready).withColumn("score", vector_to_array("probability")[1])
    return judged.where(F.col("score") >= threshold).select("id", "finding", "value", "path", "score")
