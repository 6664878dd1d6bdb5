import datetime as dt

from vitrine.plans import account_changes as plan
from vitrine.sources.schemas import ACCOUNT_CHANGES, ACCOUNTS

T0 = dt.datetime(2025, 1, 1)


def accounts(spark):
    # Made-up accounts for the test.
    return spark.createDataFrame([
        (1, "Alice", "alice@x.test", "Al", "Ice", "h1", "user", True, T0, T0),
        (2, "bobby", "bob@x.test", None, None, "h2", "admin", None, T0, T0),
    ], ACCOUNTS)


def req(seq, action, actor_id=None, username=None, email=None, first=None, last=None, pw=None):
    return (seq, T0, action, actor_id, username, email, first, last, pw)


def test_registrations(spark):
    log = [
        req(1, "register", username="carol", email="carol@x.test", pw="h"),
        req(2, "register", username="CAROL ", email="other@x.test", pw="h"),
        req(3, "register", username="alice", email="new@x.test", pw="h"),
        req(4, "register", username="daveX", email=" alice@x.test", pw="h"),
        req(5, "register", username="dan", email="dan@x.test", pw="h"),
        req(6, "register", username="erinn", email="bad email@x", pw="h"),
        req(7, "register", username="frank", email="carol@x.test", pw="h"),
        req(8, "register", username="gina1", email="g@x.test", first="G", pw=None),
        req(9, "register", username="carol", email="Carol@x.test", pw="h"),
    ]
    out, rows = plan.plan_registrations(spark.createDataFrame(log, ACCOUNT_CHANGES), accounts(spark))
    got = {r.seq: r.reason for r in out.collect()}
    assert got == {1: None, 2: "duplicate_username", 3: "duplicate_username", 4: "duplicate_email", 5: "invalid_field",
                   6: "invalid_field", 7: "duplicate_email", 8: "invalid_field", 9: "duplicate_username"}
    new = rows.collect()
    assert [(r.id, r.username, r.role, r.is_active) for r in new] == [(3, "carol", "user", True)]


def test_patches_and_deletes(spark):
    log = [
        req(1, "patch", actor_id=1, email="bob@x.test"),
        req(2, "patch", actor_id=1, email="new@x.test", first="Alicia"),
        req(3, "patch", actor_id=1, last="Z"),
        req(4, "patch", actor_id=2, email="new@x.test"),
        req(5, "patch", actor_id=1, first="Ally"),
        req(6, "patch", actor_id=7),
        req(7, "patch", actor_id=2),
        req(8, "delete", actor_id=2),
        req(9, "delete", actor_id=2),
        req(10, "delete", actor_id=8),
    ]
    batch = plan.apply_batch(spark.createDataFrame(log, ACCOUNT_CHANGES), accounts(spark))
    got = {r.seq: r.reason for r in batch.outcomes.collect()}
    assert got == {1: "duplicate_email", 2: None, 3: "invalid_field", 4: "duplicate_email", 5: "deferred",
                   6: "unknown_actor", 7: None, 8: None, 9: "unknown_actor", 10: "unknown_actor"}
    snap = {r.id: r for r in batch.snapshot.collect()}
    assert set(snap) == {1}
    assert (snap[1].email, snap[1].first_name, snap[1].last_name) == ("new@x.test", "Alicia", "Ice")


def test_lookups(spark):
    reqs = spark.createDataFrame([(1, 1, "Alice"), (2, 1, "bobby"), (3, 2, "Alice"), (4, 1, "alice"), (5, 9, "Alice")],
                                 "seq bigint, requester_id bigint, wanted string")
    got = {r.seq: (r.status, r.email) for r in plan.lookup_accounts(reqs, accounts(spark)).collect()}
    assert got == {1: ("ok", "alice@x.test"), 2: ("forbidden", None), 3: ("ok", "alice@x.test"),
                   4: ("not_found", None), 5: ("forbidden", None)}


def test_a_free_address_is_taken_once_across_actions(spark):
    log = [
        req(1, "patch", actor_id=1, email="first@x.test"),
        req(2, "register", username="carol", email="first@x.test", pw="h"),
        req(3, "register", username="danny", email="second@x.test", pw="h"),
        req(4, "patch", actor_id=2, email="second@x.test"),
    ]
    batch = plan.apply_batch(spark.createDataFrame(log, ACCOUNT_CHANGES), accounts(spark))
    assert {r.seq: r.reason for r in batch.outcomes.collect()} == {1: None, 2: "duplicate_email", 3: None, 4: "duplicate_email"}
    assert sorted((r.username, r.email) for r in batch.snapshot.collect()) == [
        ("Alice", "first@x.test"), ("bobby", "bob@x.test"), ("danny", "second@x.test")
    ]


def test_patches_that_change_nothing_leave_the_whole_row(spark):
    before = {r.id: r for r in accounts(spark).collect()}
    log = [req(1, "patch", actor_id=1), req(2, "patch", actor_id=2, email=before[2].email)]
    out, patched = plan.plan_profile_patches(spark.createDataFrame(log, ACCOUNT_CHANGES), accounts(spark))
    assert {r.seq: r.status for r in out.collect()} == {1: "accepted", 2: "accepted"}
    assert {r.id: r for r in patched.collect()} == before
