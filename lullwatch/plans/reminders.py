"""Reminder jobs: statuses, the outbox, campaign mail and the feature's audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch import settings
from lullwatch.functions.columns import best_name, inactivity_cutoff, inactivity_months
from lullwatch.operators import activity, audit, inactivity, reactivation, reminders
from lullwatch.plans.report import inactive_local_accounts, local_activity
from lullwatch.sources.sinks import checkpoint, fresh_dir
from lullwatch.sources.tables import DuplicateKey, assert_unique_columns, check_templates, load
from lullwatch.sources.versions import finished, publish

# Upper bound on template rows for the broadcast join; a larger table is shuffled.
MAX_TEMPLATE_ROWS = 10_000


def statused_requests(spark: SparkSession, tables_dir: str, with_profiles: bool = False) -> DataFrame:
    """One row per request_id with sender, recipient and ``status``."""
    requests = load(spark, tables_dir, "reminder_requests")
    accounts = load(spark, tables_dir, "accounts", ["id", "nickname", "email", "language"])
    profiles = load(spark, tables_dir, "profiles", ["id", "display_name"]) if with_profiles else None
    return reminders.request_status(requests, accounts, profiles)


def templates_for_join(spark: SparkSession, tables_dir: str,
                       default_language: str = settings.DEFAULT_LANGUAGE) -> DataFrame:
    """Validated mail templates, marked for broadcast when their size allows it.

    The validation pass counts the rows, so the size check needs no pass of
    its own; a larger table is left to a shuffle join.
    """
    templates = load(spark, tables_dir, "mail_templates")
    rows = check_templates(templates, default_language)
    return F.broadcast(templates) if rows <= MAX_TEMPLATE_ROWS else templates


def reminder_request_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct request with its recipient and outcome."""
    return statused_requests(spark, tables_dir).select(
        "request_id", "sender_id", "target_nickname", "recipient_id", "status")


def reminder_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per outcome."""
    return audit.status_counts(statused_requests(spark, tables_dir))


def reminder_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per day and outcome."""
    return audit.daily_volume(statused_requests(spark, tables_dir))


def top_reminder_senders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The senders with most accepted reminders."""
    return audit.top_senders(reminders.accepted(statused_requests(spark, tables_dir)), k)


def outbox_language_counts(spark: SparkSession, tables_dir: str,
                           default_language: str = settings.DEFAULT_LANGUAGE) -> DataFrame:
    """Accepted reminders per template language, with fallbacks."""
    queued = reminders.accepted(statused_requests(spark, tables_dir))
    localized = reminders.template_language(
        queued, templates_for_join(spark, tables_dir, default_language), default=default_language)
    return audit.outbox_language_counts(localized)


def self_reminder_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests in which the sender targets their own account."""
    requests = load(spark, tables_dir, "reminder_requests", ["request_id", "sender_id", "target_nickname"])
    return audit.self_reminder_requests(requests, load(spark, tables_dir, "accounts", ["id", "nickname"]))


def repeated_reminder_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders who asked about the same target more than once."""
    return audit.repeated_reminder_pairs(load(spark, tables_dir, "reminder_requests"))


def near_miss_request_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected targets that match one account after folding case, width and spaces."""
    requests = load(spark, tables_dir, "reminder_requests", ["request_id", "target_nickname"])
    return audit.near_miss_targets(requests, load(spark, tables_dir, "accounts", ["id", "nickname"]))


def compose_outbox(spark: SparkSession, tables_dir: str, base_url: str = settings.BASE_URL,
                   domain: str = settings.DOMAIN,
                   default_language: str = settings.DEFAULT_LANGUAGE,
                   requests: DataFrame | None = None) -> DataFrame:
    """Composed messages for the accepted requests (all requests unless given)."""
    accounts = load(spark, tables_dir, "accounts", ["id", "nickname", "email", "language"])
    profiles = load(spark, tables_dir, "profiles", ["id", "display_name"])
    requests = requests if requests is not None else load(spark, tables_dir, "reminder_requests")
    return reminders.reminder_outbox(requests, accounts, profiles,
                                     templates_for_join(spark, tables_dir, default_language),
                                     base_url, domain, default_language)


def reminder_outbox(spark: SparkSession, tables_dir: str, base_url: str = settings.BASE_URL,
                    domain: str = settings.DOMAIN, default_language: str = settings.DEFAULT_LANGUAGE,
                    out: str | None = None) -> DataFrame:
    """Validate, compose and store one batch of reminder messages; return the stored batch.

    The batch goes to its own folder. If ``out`` already holds a finished
    batch, nothing is composed again and the stored messages are returned,
    so a rerun of the same batch cannot produce a second message.
    """
    if out is not None and (done := finished(spark, out)):
        return spark.read.parquet(f"{done[0]}/outbox")
    accounts = load(spark, tables_dir, "accounts", ["id", "nickname"])
    assert_unique_columns(accounts, ["id", "nickname"], "accounts")
    outbox = compose_outbox(spark, tables_dir, base_url, domain, default_language)
    version = publish(spark, out or fresh_dir(spark, "outbox"), {"outbox": outbox})
    return spark.read.parquet(f"{version}/outbox")


def campaign_messages(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                      months=settings.MONTHS, sender_id: int = settings.CAMPAIGN_SENDER,
                      base_url: str = settings.BASE_URL, domain: str = settings.DOMAIN,
                      default_language: str = settings.DEFAULT_LANGUAGE) -> DataFrame:
    """One reminder from ``sender_id`` to every reachable inactive local account but the sender.

    Fails if the sender has no account.
    """
    inactive = inactive_local_accounts(spark, tables_dir, as_of, months, ("id", "nickname"),
                                       ("email", "language"))
    # The sender is one account (ids are unique): read its nickname and best
    # name once and attach them as literals rather than joining every
    # recipient to a single row.
    sender = (load(spark, tables_dir, "accounts", ["id", "nickname"]).where(F.col("id") == F.lit(sender_id))
              .join(load(spark, tables_dir, "profiles", ["id", "display_name"]), "id", "left")
              .select("nickname", best_name(F.col("display_name"), F.col("nickname")).alias("name"))
              .limit(2).collect())
    if len(sender) > 1:
        raise DuplicateKey(f"accounts.id repeats, e.g. {sender_id!r}")
    if not sender:
        raise ValueError(f"the sender {sender_id!r} has no account")
    nickname, name = sender[0]
    recipients = (inactivity.reachable_accounts(inactive).where(F.col("id") != F.lit(sender_id))
                  .select(F.col("id").alias("recipient_id"), "nickname",
                          F.col("email").alias("recipient_email"),
                          F.col("language").alias("recipient_language"),
                          F.lit(sender_id).cast("bigint").alias("sender_id"),
                          F.lit(nickname).cast("string").alias("sender_nickname"),
                          F.lit(name).cast("string").alias("sender_name")))
    templates = templates_for_join(spark, tables_dir, default_language)
    localized = reminders.template_language(recipients, templates, default=default_language)
    return (reminders.compose(localized, templates, base_url, domain, "nickname")
            .select("sender_id", "recipient_id", F.col("recipient_email").alias("email"), "language",
                    "subject", "body", "headers"))


def inactive_reminder_campaign(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The campaign's messages (see ``campaign_messages`` for the options), not stored."""
    return campaign_messages(spark, tables_dir, **options) \
        .select("recipient_id", "email", "language", "subject", "body")


def inactive_reminder_campaign_outbox(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                                      out: str | None = None, **options) -> DataFrame:
    """Store the campaign's messages as the batch of its run date; return the stored batch.

    A rerun for the same date replaces the batch, also by an empty one; other dates stay.
    """
    messages = campaign_messages(spark, tables_dir, as_of, **options)
    batch = messages.select(F.lit(str(as_of)).cast("date").alias("run_date"), "*")
    version = publish(spark, f"{out or fresh_dir(spark, 'campaign')}/run_date={as_of}", {"outbox": batch})
    return spark.read.schema(batch.schema).parquet(f"{version}/outbox").select(batch.columns)


def reminders_to_active_accounts(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                                 months=settings.MONTHS) -> DataFrame:
    """Accepted reminders whose recipient is not an inactive local account."""
    queued = checkpoint(reminders.accepted(statused_requests(spark, tables_dir)).select("request_id", "recipient_id"))
    notices = load(spark, tables_dir, "notices", ["profile_id", "created"])
    cutoff = inactivity_cutoff(inactivity_months(months), as_of)
    return audit.reminders_to_active(queued, local_activity(spark, tables_dir),
                                     activity.latest_activity(notices), cutoff)


def reminder_reactivation(spark: SparkSession, tables_dir: str,
                          horizon_days: int = settings.RESPONSE_DAYS) -> DataFrame:
    """For each accepted reminder: the recipient's first notice within the horizon, if any."""
    queued = checkpoint(reminders.accepted(statused_requests(spark, tables_dir))
                        .select("request_id", "recipient_id", "requested_at"))
    notices = load(spark, tables_dir, "notices", ["profile_id", "created"])
    first = reactivation.first_post_after(queued, notices, horizon_days)
    return (queued.join(first, "request_id", "left")
                  .select("request_id", "recipient_id", "requested_at", "first_post_after",
                          F.col("first_post_after").isNotNull().alias("reactivated")))


LEDGER_COLUMNS = ("request_id", "sender_id", "recipient_id", "status", "email", "language",
                  "subject", "body", "headers")


def process_request_batch(spark: SparkSession, tables_dir: str, batch: DataFrame, batch_id: str,
                          outbox_dir: str, base_url: str = settings.BASE_URL,
                          domain: str = settings.DOMAIN,
                          default_language: str = settings.DEFAULT_LANGUAGE) -> None:
    """Process one batch of requests into ``outbox_dir/batch=<batch_id>``, resumably.

    Each batch folder records every request it processed (with its status)
    and the messages of the accepted ones, in one write, so the record and
    the messages cannot disagree. Requests already recorded by an earlier
    batch are skipped; a batch whose folder is finished is not run again.
    After a stop, rerunning the batches in order resumes without a second
    message for any request.
    """
    target = f"{outbox_dir}/batch={batch_id}"
    if finished(spark, target):
        return
    done = processed_requests(spark, outbox_dir)
    fresh = reminders.dedupe_requests(batch)
    if done is not None:
        fresh = fresh.join(done, "request_id", "left_anti")
    accounts = load(spark, tables_dir, "accounts", ["id", "nickname", "email", "language"])
    profiles = load(spark, tables_dir, "profiles", ["id", "display_name"])
    templates = templates_for_join(spark, tables_dir, default_language)
    statused = reminders.request_status(fresh, accounts, profiles)
    localized = reminders.template_language(statused, templates, default=default_language)
    composed = reminders.compose(localized, templates, base_url, domain)
    queued = F.col("status") == "queued"
    record = composed.select(
        "request_id", "sender_id", "recipient_id", "status",
        *[F.when(queued, c).alias(n) for n, c in (
            ("email", F.col("recipient_email")), ("language", F.col("language")),
            ("subject", F.col("subject")), ("body", F.col("body")), ("headers", F.col("headers")))])
    publish(spark, target, {"requests": record})


def processed_requests(spark: SparkSession, outbox_dir: str) -> DataFrame | None:
    """request_ids recorded by the finished batches in ``outbox_dir`` (None before the first)."""
    batches = finished(spark, f"{outbox_dir}/batch=*")
    return spark.read.parquet(*(f"{batch}/requests" for batch in batches)).select("request_id") if batches else None


def batch_outbox(spark: SparkSession, outbox_dir: str) -> DataFrame:
    """Messages of all finished batches: the accepted requests only."""
    stored = spark.read.parquet(*(f"{batch}/requests" for batch in finished(spark, f"{outbox_dir}/batch=*")))
    return stored.where(F.col("status") == "queued").drop("status")
