"""Account change batches: registrations, profile patches and deletions.

Outcomes are ``accepted`` or ``rejected`` with a reason:

* register: invalid_field, duplicate_email, duplicate_username
* patch: unknown_actor, invalid_field, duplicate_email, deferred
* delete: unknown_actor

E-mails are unique as stripped text (case included); usernames are unique
ignoring case. A key is taken by a stored account or by an earlier accepted
request of the same batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import strip
from vitrine.operators.actors import distinct_requests
from vitrine.operators.keys import first_claims
from vitrine.operators.ordinal import number_in_order
from vitrine.operators.validation import account_errors, profile_errors
from vitrine.sources.parallel import run_all
from vitrine.sources.retained import Retained
from vitrine.sources.schemas import ACCOUNTS
from vitrine.sources.workspace import ensure_checkpoint_dir

OUTCOME_COLUMNS = ["seq", "action", "status", "reason", "id"]


def _keep(retained: Retained | None, df: DataFrame) -> DataFrame:
    return retained.keep(df) if retained is not None else df


def _status(reason: Column) -> Column:
    return F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))


def _batch_time(reqs: DataFrame, batch_time: Column | None) -> Column:
    return batch_time if batch_time is not None else reqs.select(F.max("received_at")).scalar()


def plan_registrations(
    changes: DataFrame, accounts: DataFrame, batch_time: Column | None = None, retained: Retained | None = None
) -> tuple[DataFrame, DataFrame]:
    """Outcomes of registrations and the new accounts (role user, active, ids above the maximum)."""
    ensure_checkpoint_dir(changes.sparkSession)
    reg = distinct_requests(changes).where(F.col("action") == "register")
    reg = reg.withColumn("_bad", account_errors()).withColumn("_email", strip("email")).withColumn(
        "_uname", F.lower(strip("username"))
    )
    emails = accounts.select(F.col("email").alias("_email")).distinct().withColumn("_email_stored", F.lit(True))
    names = accounts.select(F.lower("username").alias("_uname")).distinct().withColumn("_uname_stored", F.lit(True))
    reg = reg.join(emails, "_email", "left").join(names, "_uname", "left")
    invalid = F.size("_bad") > 0
    stored_clash = F.col("_email_stored").isNotNull() | F.col("_uname_stored").isNotNull()
    reg = reg.withColumn("_cand", ~invalid & ~stored_clash).checkpoint()
    winners = first_claims(reg.where("_cand"), "seq", [["_email"], ["_uname"]]).withColumn("_win", F.lit(True))
    reg = reg.join(winners, "seq", "left")
    win_emails = reg.where(F.col("_win")).select(F.col("_email").alias("_we"), F.col("seq").alias("_wseq"))
    reg = reg.join(win_emails, (reg["_email"] == win_emails["_we"]) & (win_emails["_wseq"] < reg["seq"]), "left")
    reason = (
        F.when(invalid, F.lit("invalid_field"))
        .when(F.col("_email_stored").isNotNull() | F.col("_wseq").isNotNull(), F.lit("duplicate_email"))
        .when(F.col("_win").isNull(), F.lit("duplicate_username"))
    )
    reg = _keep(retained, reg.withColumn("_reason", reason).dropDuplicates(["seq"]))
    start = F.coalesce(accounts.select(F.max("id")).scalar(), F.lit(-1)) + F.lit(1)
    acc = number_in_order(reg.where(F.col("_reason").isNull()), "seq", "_new_id", start)
    when_ = _batch_time(reg, batch_time).cast("timestamp_ntz")
    rows = acc.select(
        F.col("_new_id").alias("id"), strip("username").alias("username"), F.col("_email").alias("email"),
        strip("first_name").alias("first_name"), strip("last_name").alias("last_name"),
        F.col("password_hash").alias("hashed_password"), F.lit("user").alias("role"),
        F.lit(True).alias("is_active"), when_.alias("create_timestamp"), when_.alias("update_timestamp"), "seq",
    )
    out = reg.join(rows.select("seq", F.col("id").alias("_id")), "seq", "left").select(
        "seq", F.lit("register").alias("action"), _status(F.col("_reason")).alias("status"),
        F.col("_reason").alias("reason"), F.col("_id").alias("id"),
    )
    return out, rows.drop("seq")


def plan_profile_patches(
    changes: DataFrame, accounts: DataFrame, batch_time: Column | None = None, retained: Retained | None = None
) -> tuple[DataFrame, DataFrame]:
    """Outcomes of profile patches and the patched accounts; NULL fields stay as they are."""
    ensure_checkpoint_dir(changes.sparkSession)
    p = distinct_requests(changes).where(F.col("action") == "patch")
    p = p.withColumn("_bad", profile_errors()).withColumn("_email", strip("email"))
    owners = accounts.select(F.col("id").alias("actor_id"), F.lit(True).alias("_known"))
    p = p.join(owners, "actor_id", "left")
    taken = accounts.select(F.col("email").alias("_email"), F.col("id").alias("_email_owner"))
    p = p.join(taken, "_email", "left")
    stored_clash = F.col("_email_owner").isNotNull() & (F.col("_email_owner") != F.col("actor_id"))
    pre = (
        F.when(F.col("_known").isNull(), F.lit("unknown_actor"))
        .when(F.size("_bad") > 0, F.lit("invalid_field"))
        .when(stored_clash, F.lit("duplicate_email"))
    )
    p = p.withColumn("_pre", pre).dropDuplicates(["seq"]).checkpoint()
    winners = first_claims(p.where(F.col("_pre").isNull()), "seq", [["actor_id"], ["_email"]]).withColumn(
        "_win", F.lit(True)
    )
    p = p.join(winners, "seq", "left")
    win_emails = p.where(F.col("_win") & F.col("_email").isNotNull()).select(
        F.col("_email").alias("_we"), F.col("seq").alias("_wseq")
    )
    p = p.join(win_emails, (p["_email"] == win_emails["_we"]) & (win_emails["_wseq"] < p["seq"]), "left")
    reason = F.coalesce(
        F.col("_pre"),
        F.when(F.col("_win").isNull() & F.col("_wseq").isNotNull(), F.lit("duplicate_email")),
        F.when(F.col("_win").isNull(), F.lit("deferred")),
    )
    p = _keep(retained, p.withColumn("_reason", reason).dropDuplicates(["seq"]))
    out = p.select(
        "seq", F.lit("patch").alias("action"), _status(F.col("_reason")).alias("status"),
        F.col("_reason").alias("reason"), F.col("actor_id").alias("id"),
    )
    when_ = _batch_time(p, batch_time).cast("timestamp_ntz")
    acc = p.where(F.col("_reason").isNull()).select(
        F.col("actor_id").alias("id"), F.col("_email").alias("_new_email"),
        strip("first_name").alias("_new_first_name"), strip("last_name").alias("_new_last_name"),
    )
    joined = accounts.join(acc, "id")
    # An accepted patch that gives nothing new leaves the account as it was, its time stamp too.
    changes_any = F.lit(False)
    for name in ("email", "first_name", "last_name"):
        changes_any = changes_any | (F.col(f"_new_{name}").isNotNull() & ~F.col(f"_new_{name}").eqNullSafe(F.col(name)))
    cols = []
    for f in ACCOUNTS.fields:
        if f.name in ("email", "first_name", "last_name"):
            cols.append(F.coalesce(F.col(f"_new_{f.name}"), F.col(f.name)).alias(f.name))
        elif f.name == "update_timestamp":
            cols.append(F.when(changes_any, when_).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return out, joined.select(*cols)


def plan_deletions(changes: DataFrame, accounts: DataFrame, retained: Retained | None = None) -> DataFrame:
    """Outcomes of account deletions; a second delete of one account finds nothing."""
    d = distinct_requests(changes).where(F.col("action") == "delete")
    owners = accounts.select(F.col("id").alias("actor_id"), F.lit(True).alias("_known"))
    d = d.join(owners, "actor_id", "left")
    firsts = d.where(F.col("_known").isNotNull()).groupBy("actor_id").agg(F.min("seq").alias("_first"))
    d = d.join(firsts, "actor_id", "left")
    reason = F.when(F.col("_known").isNull() | (F.col("seq") != F.col("_first")), F.lit("unknown_actor"))
    return _keep(retained, d.select(
        "seq", F.lit("delete").alias("action"), _status(reason).alias("status"), reason.alias("reason"),
        F.when(reason.isNull(), F.col("actor_id")).alias("id"),
    ))


@dataclass
class AccountBatch:
    outcomes: DataFrame
    snapshot: DataFrame


def apply_batch(
    changes: DataFrame, accounts: DataFrame, batch_time: Column | None = None, retained: Retained | None = None
) -> AccountBatch:
    """Registrations, patches and deletions against the start snapshot; deletions win over patches."""
    planned = run_all({
        "register": lambda: plan_registrations(changes, accounts, batch_time, retained),
        "patch": lambda: plan_profile_patches(changes, accounts, batch_time, retained),
    })
    reg_out, new_rows = planned["register"]
    pat_out, patched = planned["patch"]
    del_out = plan_deletions(changes, accounts, retained)
    # A registration and a patch may both take an address that was free at the start: the earlier one keeps it.
    accepted = F.col("status") == "accepted"
    registered = reg_out.where(accepted).join(new_rows.select("id", "email"), "id").select("email", F.col("seq").alias("_r"))
    renamed = pat_out.where(accepted).join(patched.select("id", "email"), "id").select("email", F.col("seq").alias("_p"))
    late = _keep(retained, registered.join(renamed, "email").select(F.greatest("_r", "_p").alias("seq")))

    def without_late(out: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        lost = out.join(late, "seq", "left_semi")
        settled = lost.select(
            "seq", "action", F.lit("rejected").alias("status"), F.lit("duplicate_email").alias("reason"),
            F.when(F.col("action") == "patch", F.col("id")).alias("id"),
        )
        return out.join(late, "seq", "left_anti").unionByName(settled), rows.join(lost.select("id"), "id", "left_anti")

    reg_out, new_rows = without_late(reg_out, new_rows)
    pat_out, patched = without_late(pat_out, patched)
    removed = del_out.where(F.col("status") == "accepted").select("id")
    snap = (
        accounts.join(patched.select("id"), "id", "left_anti")
        .unionByName(patched)
        .join(removed, "id", "left_anti")
        .unionByName(new_rows)
    )
    outcomes = reg_out.unionByName(pat_out).unionByName(del_out).select(*OUTCOME_COLUMNS)
    return AccountBatch(outcomes, snap)


def lookup_requests(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Stand-in lookups from a change log: each row with an actor asks for its username, or the actor's own."""
    reqs = distinct_requests(changes).where(F.col("actor_id").isNotNull())
    own = accounts.select(F.col("id").alias("actor_id"), F.col("username").alias("_own"))
    return reqs.join(own, "actor_id", "left").select(
        "seq", F.col("actor_id").alias("requester_id"), F.coalesce("username", "_own").alias("wanted")
    )


def lookup_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Answer (seq, requester_id, wanted) lookups: not_found, forbidden or ok with the account's public fields.

    A username is visible to its own account and to admins; the password
    hash is never output.
    """
    found = accounts.select(
        F.col("username").alias("wanted"), F.struct("id", "username", "email", "first_name", "last_name", "role", "is_active").alias("_a")
    )
    roles = accounts.select(F.col("id").alias("requester_id"), F.col("role").alias("_req_role"))
    r = requests.join(found, "wanted", "left").join(roles, "requester_id", "left")
    status = (
        F.when(F.col("_a").isNull(), F.lit("not_found"))
        .when(
            ~(F.coalesce(F.col("_req_role") == "admin", F.lit(False)) | (F.col("_a.id") == F.col("requester_id"))),
            F.lit("forbidden"),
        )
        .otherwise(F.lit("ok"))
    )
    r = r.withColumn("status", status)
    ok = F.col("status") == "ok"
    return r.select(
        "seq", "status",
        *[F.when(ok, F.col(f"_a.{c}")).alias(c) for c in ("id", "username", "email", "first_name", "last_name", "role", "is_active")],
    )
