"""Accounts of one person, linked over shared e-mails."""

from __future__ import annotations

from riverbed.plans.identities import people


def test_chains_shared_addresses_and_loners(spark):
    # Made-up accounts: a long chain, an address that many share, and accounts that nothing links.
    chain = [(f"c{at:02}", f"link{at + step}@x") for at in range(20) for step in (0, 1)]
    shared = [(f"s{at:03}", " Office@X " if at % 2 else "office@x") for at in range(300)]
    loners = [("n1", None), ("n2", ""), ("n3", "  "), ("N3", " "), ("n4", "own@x"), ("n4", "other@x"), (None, "own@x"), (None, "link1@x")]
    found = {r["user_id"]: tuple(r)[1:] for r in
             people(spark.createDataFrame([*chain, *shared, *loners, *loners], "user_id STRING, email STRING")).collect()}
    expected = {user: ("c00", 20, 21) for user, _ in chain} | {user: ("s000", 300, 1) for user, _ in shared}
    expected |= {user: (user, 1, 0) for user in ("n1", "n2", "n3", "N3")} | {"n4": ("n4", 1, 2)}
    assert found == expected
    assert people(spark.createDataFrame([], "user_id STRING, email STRING")).count() == 0
