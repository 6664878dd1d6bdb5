"""Replay account requests one at a time in seq order, as a live service would.

Registrations compete for e-mails and usernames with profile patches and with
each other, patches free e-mails, deletions free both, and later requests may
name accounts that earlier ones created. So whether a request is accepted
depends on which earlier ones were.

The replay starts from a guess of who is accepted. Each round works out, with
joins and bounded windows, what every request would find if the guess were
right, and decides all requests anew. A decision looks only at lower seqs, so
with each round at least one more request is settled for good, and a round
that changes nothing has found the one true outcome. The number of rounds is
that of requests hanging on each other in a chain, whatever the size of the
log or of its busiest key.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import strip
from vitrine.operators.actors import distinct_requests
from vitrine.operators.ordinal import last_before, number_in_order
from vitrine.operators.validation import account_errors, profile_errors
from vitrine.sources.schemas import ACCOUNTS
from vitrine.sources.sinks import write_and_read

#: Holder of an e-mail or username that nobody has.
FREE = -1
#: What an account starts with; patches change all but the username.
PROFILE = ("email", "first_name", "last_name")


@dataclass
class AccountReplay:
    """``outcomes`` has every request, ``table`` the final accounts with ``last_seq``."""

    outcomes: DataFrame
    table: DataFrame


def _requests(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct requests with the stored accounts they touch: the actor's own, and who holds what they ask for."""
    reg = F.col("action") == "register"
    reqs = distinct_requests(changes).where(F.col("action").isin("register", "patch", "delete"))
    bad = F.when(reg, F.size(account_errors()) > 0).when(F.col("action") == "patch", F.size(profile_errors()) > 0)
    reqs = reqs.select(
        "seq", "action", F.when(~reg, F.col("actor_id")).alias("actor_id"), F.coalesce(bad, F.lit(False)).alias("bad"),
        *[F.when(F.col("action") != "delete", strip(c)).alias(c) for c in PROFILE],
        F.when(reg, strip("username")).alias("username"), F.when(reg, F.col("password_hash")).alias("password_hash"),
    )
    own = accounts.select(
        F.col("id").alias("actor_id"), F.struct(F.lower("username").alias("name"), *PROFILE).alias("stored")
    )
    mails = accounts.select("email", F.col("id").alias("mail_holder"))
    names = accounts.select(F.lower("username").alias("_name"), F.col("id").alias("name_holder"))
    found = reqs.join(own, "actor_id", "left").join(mails, "email", "left")
    return found.join(names, F.lower(found["username"]) == names["_name"], "left").drop("_name")


def _round(reqs: DataFrame, first_id: Column, work_dir: str) -> DataFrame:
    """Decide every request anew, given the column ``ok`` that says which are taken to be accepted.

    Each of its steps looks at all requests from several sides, so what it finds is written before the next step.

    Adds ``id`` (the account concerned), ``began`` (what it started with),
    ``mail`` (its e-mail before the request) and ``reason``.
    """
    reg, ok = F.col("action") == "register", F.col("ok")

    def written(df: DataFrame, name: str) -> DataFrame:
        return write_and_read(reqs.sparkSession, df, os.path.join(work_dir, name))

    born = written(number_in_order(reqs.where(reg & ok).select("seq", "username", *PROFILE), "seq", "new_id", first_id), "born")
    created = born.select(
        F.col("new_id").alias("actor_id"), F.col("seq").alias("birth"),
        F.struct(F.lower("username").alias("name"), *PROFILE).alias("created"),
    )
    r = reqs.join(born.select("seq", "new_id"), "seq", "left").join(created, "actor_id", "left")
    r = r.withColumn("id", F.coalesce("new_id", "actor_id")).withColumn(
        "began", F.coalesce("stored", F.when(F.col("birth") < F.col("seq"), F.col("created")))
    )
    deaths = r.where((F.col("action") == "delete") & F.col("began").isNotNull()).groupBy("actor_id").agg(F.min("seq").alias("death"))
    r = r.join(deaths, "actor_id", "left")
    alive = F.col("began").isNotNull() & (F.col("death").isNull() | (F.col("seq") <= F.col("death")))
    r = written(r.withColumn("alive", alive).drop("new_id", "birth", "created", "death"), "alive")

    # The e-mail of each actor's account just before the request.
    acts = r.where("alive").select("id", "seq", F.when(ok & (F.col("action") == "patch"), F.col("email")).alias("email"))
    before = last_before(acts, ["id"], "seq", "email", "changed_to").select("seq", "changed_to")
    r = r.join(before, "seq", "left").withColumn("mail", F.coalesce("changed_to", "began.email")).drop("changed_to")
    r = written(r, "mails")

    # Who holds the e-mail and username that a request asks for: the last one to take or free them.
    def claim(kind: str, key: Column, wanted: Column, holder: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"), wanted.alias("wanted"), holder.alias("holder"))

    taker = F.when(ok & (reg | F.col("alive")), F.col("id"))
    leaves = F.col("alive") & (F.col("action") == "delete")
    moves = F.col("alive") & ok & (F.col("action") == "patch") & (F.col("email") != F.col("mail"))
    free = F.lit(FREE).cast("bigint")
    claims = F.array(
        F.when(F.col("email").isNotNull(), claim("mail", F.col("email"), F.lit(True), taker)),
        F.when(F.col("username").isNotNull(), claim("name", F.lower("username"), F.lit(True), taker)),
        F.when(leaves | moves, claim("mail", F.col("mail"), F.lit(False), free)),
        F.when(leaves, claim("name", F.col("began.name"), F.lit(False), free)),
    )
    events = r.select("seq", F.explode(F.array_compact(claims)).alias("c")).select("seq", "c.*")
    held = last_before(events, ["kind", "key"], "seq", "holder", "by").where("wanted")
    held = held.groupBy("seq").agg(*[F.max(F.when(F.col("kind") == k, F.col("by"))).alias(f"{k}_by") for k in ("mail", "name")])
    r = r.join(held, "seq", "left")
    mail_by, name_by = F.coalesce("mail_by", "mail_holder", free), F.coalesce("name_by", "name_holder", free)
    reason = (
        F.when(~reg & ~F.col("alive"), F.lit("unknown_actor"))
        .when(F.col("bad"), F.lit("invalid_field"))
        .when((mail_by != FREE) & (reg | (mail_by != F.col("id"))), F.lit("duplicate_email"))
        .when(reg & (name_by != FREE), F.lit("duplicate_username"))
    )
    return written(r.withColumn("reason", reason).drop("alive", "mail_by", "name_by"), "decided")


def _settled(reqs: DataFrame, first_id: Column, work_dir: str) -> DataFrame:
    """All requests with their true ``reason``; each round leaves committed tables."""
    spark, columns = reqs.sparkSession, reqs.columns
    likely = ~F.col("bad") & ((F.col("action") != "register") | (F.col("mail_holder").isNull() & F.col("name_holder").isNull()))
    guess, rounds = write_and_read(spark, reqs.withColumn("ok", likely), os.path.join(work_dir, "requests")), 0
    while True:
        rounds += 1
        decided = _round(guess, first_id, os.path.join(work_dir, f"round-{rounds}"))
        if decided.where(F.col("ok") != F.col("reason").isNull()).isEmpty():
            return decided
        guess = decided.select(*columns, F.col("reason").isNull().alias("ok"))


def replay(changes: DataFrame, accounts: DataFrame, batch_time: Column, work_dir: str) -> AccountReplay:
    """Final accounts and outcomes; intermediate tables go to ``work_dir``, a folder shared by all executors.

    New accounts get ids above the highest stored one, in seq order, and
    texts are stored stripped. ``batch_time`` stamps new accounts and those
    whose values a patch changed. ``last_seq`` is the last request that
    created the account or changed a value.
    """
    first_id = F.coalesce(accounts.select(F.max("id")).scalar(), F.lit(-1)) + F.lit(1)
    done = _settled(_requests(changes, accounts), first_id, work_dir)
    accepted, patch = F.col("reason").isNull(), F.col("action") == "patch"
    outcomes = done.select(
        "seq", "action", F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"), "reason",
        F.when(accepted, F.col("id")).alias("id"),
    )
    patches = done.where(accepted & patch)
    changed = F.col("email") != F.col("mail")
    for name in ("first_name", "last_name"):
        patches = last_before(patches, ["id"], "seq", name, f"_{name}")
        old = F.coalesce(f"_{name}", f"began.{name}")
        changed = F.coalesce(changed, F.lit(False)) | (F.col(name).isNotNull() & ~F.col(name).eqNullSafe(old))
    latest = patches.groupBy("id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_{c}") for c in PROFILE],
        F.max(F.when(changed, F.col("seq"))).alias("_changed"),
    )
    created = done.where(accepted & (F.col("action") == "register")).select(
        "id", "username", *PROFILE, F.col("password_hash").alias("hashed_password"), F.lit("user").alias("role"),
        F.lit(True).alias("is_active"), batch_time.alias("create_timestamp"), batch_time.alias("update_timestamp"),
        F.col("seq").alias("_created"),
    )
    gone = done.where(accepted & (F.col("action") == "delete")).select("id")
    everyone = accounts.select(*ACCOUNTS.fieldNames()).unionByName(created, allowMissingColumns=True)
    final = everyone.join(gone, "id", "left_anti").join(latest, "id", "left")
    values = {c: F.coalesce(f"_{c}", c) for c in PROFILE}
    values["update_timestamp"] = F.when(F.col("_changed").isNotNull(), batch_time).otherwise(F.col("update_timestamp"))
    return AccountReplay(
        outcomes,
        final.select(
            *[values.get(c, F.col(c)).alias(c) for c in ACCOUNTS.fieldNames()], F.coalesce("_changed", "_created").alias("last_seq")
        ),
    )
