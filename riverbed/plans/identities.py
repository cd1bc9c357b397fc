"""Which shopper accounts belong to the same person.

Accounts that ever had the same e-mail are linked, and a person is everyone reachable over
such links. An e-mail links each of its accounts to the smallest one, so an address that many
accounts share gives one link per account rather than one per pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.components import connected_components, stored
from riverbed.session import load_table, new_work_dir

ACCOUNT_TABLES = ["shoppers", "shopper_updates", "shopper_changes"]


def people(accounts: DataFrame) -> DataFrame:
    """One row per ``user_id`` with its person, and how many accounts and e-mails that person has.

    ``accounts`` holds a ``user_id`` and an ``email`` per row, repeats included. Rows without a user are
    left out; e-mails are compared in lower case without outer spaces, and NULL or empty ones link nothing.
    """
    folder = new_work_dir(accounts.sparkSession, "people")
    held = stored(accounts.where("user_id IS NOT NULL")
                  .select("user_id", F.nullif(F.trim(F.lower("email")), F.lit("")).alias("email")).distinct(), f"{folder}/held")
    emails = held.where("email IS NOT NULL").groupBy("email").agg(F.min("user_id").alias("first_user"))
    linked = connected_components(held.join(emails, "email").where("user_id <> first_user"), "user_id", "first_user")
    users = stored(held.select("user_id").distinct()
                   .join(linked.withColumnRenamed("node", "user_id"), "user_id", "left")
                   .select("user_id", F.coalesce("component", "user_id").alias("person_id")), f"{folder}/users")
    # An e-mail counts for the person of any of its accounts: they are all the same.
    counts = (users.select("person_id", F.lit(1).alias("account"), F.lit(0).alias("email"))
              .unionAll(emails.join(users, emails.first_user == users.user_id).select("person_id", F.lit(0), F.lit(1)))
              .groupBy("person_id").agg(F.sum("account").alias("accounts"), F.sum("email").alias("emails")))
    return users.join(counts, "person_id").select("user_id", "person_id", "accounts", "emails")


def shopper_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every account of the shop, over all loads of accounts and changes."""
    return people(reduce(DataFrame.unionAll, (load_table(spark, data_dir, name).select("user_id", "email")
                                              for name in ACCOUNT_TABLES)))


# -- result SQL (DuckDB dialect) describing the result above ---------------------

PEOPLE_SQL = """
WITH RECURSIVE a AS (SELECT DISTINCT user_id, nullif(trim(lower(email)), '') AS email
                     FROM (SELECT user_id, email FROM shoppers UNION ALL SELECT user_id, email FROM shopper_updates
                           UNION ALL SELECT user_id, email FROM shopper_changes) WHERE user_id IS NOT NULL),
l AS (SELECT DISTINCT x.user_id, y.user_id AS other FROM a x JOIN a y ON x.email = y.email),
r AS (SELECT DISTINCT user_id, user_id AS other FROM a
      UNION SELECT r.user_id, l.other FROM r JOIN l ON r.other = l.user_id),
p AS (SELECT user_id, min(other) AS person_id FROM r GROUP BY user_id),
n AS (SELECT person_id, count(DISTINCT user_id) AS accounts, count(DISTINCT email) AS emails
      FROM p JOIN a USING (user_id) GROUP BY person_id)
SELECT user_id, person_id, accounts, emails FROM p JOIN n USING (person_id)
"""
