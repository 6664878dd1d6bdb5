"""The replay of account requests against a walk through the log, one request after the other."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from vitrine.operators.validation import account_errors, profile_errors
from vitrine.plans.account_replay import replay
from vitrine.sources.schemas import ACCOUNT_CHANGES, ACCOUNTS
from vitrine.sources.tables import read_table
from vitrine.sources.workspace import new_run_dir

T0, NOW = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)


def strip(text):
    return None if text is None else text.strip()


def walk(log, accounts):
    """Final (id, username, email, first, last, updated, last_seq) and the reason of every seq."""
    table = {a["id"]: dict(a.asDict(), last_seq=None) for a in accounts}
    top, reasons = max(table, default=-1), {}
    for r in sorted({r["seq"]: r for r in log}.values(), key=lambda r: r["seq"]):
        own, mail, reason = table.get(r["actor_id"]), strip(r["email"]), None
        if r["action"] == "register":
            if r["bad_account"]:
                reason = "invalid_field"
            elif any(a["email"] == mail for a in table.values()):
                reason = "duplicate_email"
            elif any(a["username"].lower() == strip(r["username"]).lower() for a in table.values()):
                reason = "duplicate_username"
            else:
                top += 1
                table[top] = dict(
                    id=top, username=strip(r["username"]), email=mail, first_name=strip(r["first_name"]),
                    last_name=strip(r["last_name"]), update_timestamp=NOW, last_seq=r["seq"],
                )
        elif own is None:
            reason = "unknown_actor"
        elif r["action"] == "delete":
            del table[r["actor_id"]]
        elif r["bad_profile"]:
            reason = "invalid_field"
        elif mail is not None and any(a["email"] == mail for a in table.values() if a is not own):
            reason = "duplicate_email"
        else:
            new = {c: strip(r[c]) for c in ("email", "first_name", "last_name") if r[c] is not None}
            if any(own[c] != v for c, v in new.items()):
                own.update(new, update_timestamp=NOW, last_seq=r["seq"])
        reasons[r["seq"]] = reason
    columns = ("id", "username", "email", "first_name", "last_name", "update_timestamp", "last_seq")
    return sorted(tuple(a[c] for c in columns) for a in table.values()), reasons


def compare(spark, log, accounts):
    checks = log.select("*", (F.size(account_errors()) > 0).alias("bad_account"), (F.size(profile_errors()) > 0).alias("bad_profile"))
    want, reasons = walk(checks.collect(), accounts.collect())
    result = replay(log, accounts, F.lit(str(NOW)).cast("timestamp_ntz"), new_run_dir(spark, "test_account_replay"))
    columns = ("id", "username", "email", "first_name", "last_name", "update_timestamp", "last_seq")
    assert {r.seq: r.reason for r in result.outcomes.collect()} == reasons
    assert sorted(tuple(r) for r in result.table.select(*columns).collect()) == want


@pytest.mark.parametrize("seed", range(2))
def test_random_logs_with_few_names(spark, seed):
    # Made-up accounts and requests that keep meeting in the same few names, addresses and ids.
    rng = random.Random(seed)
    stored = [(i, f"user{i}", f"m{i}@x.test", None, "Stone", "h", "user", True, T0, T0) for i in range(3)]
    log = []
    for seq in range(40):
        action = rng.choice(["register", "register", "patch", "patch", "delete"])
        name = rng.choice(["user", "USER", " user"]) + str(rng.randrange(8)) if action == "register" else None
        mail = f"m{rng.randrange(8)}@x.test" if action == "register" or rng.random() < 0.7 else None
        actor = None if action == "register" else rng.randrange(9)
        first = rng.choice([None, None, "Ann", " Bo ", "C"])
        log += [(seq * 7, T0, action, actor, name, mail, first, None, "h")] * rng.choice([1, 1, 2])
    rng.shuffle(log)
    compare(spark, spark.createDataFrame(log, ACCOUNT_CHANGES), spark.createDataFrame(stored, ACCOUNTS))


def test_given_log(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    compare(spark, read_table(spark, base, "account_changes"), read_table(spark, base, "accounts"))


def test_empty_tables(spark):
    compare(spark, spark.createDataFrame([], ACCOUNT_CHANGES), spark.createDataFrame([], ACCOUNTS))
