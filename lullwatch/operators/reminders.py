"""Reminder requests: resolve sender and recipient, judge them, compose mail.

Each request row is one "remind this user" click. Requests are resolved
against accounts with two equi-joins, given exactly one status by ordered
guards, and the accepted ones are rendered from a per-language template
into an outbox row. No mail is sent from a task: a retried task would send
it twice, so composing and delivering are separate steps.

Hot keys (one moderator sending many requests, one popular target) sit on
the request side of each join, against a unique key on the account side.
The lookups serve such keys from a broadcast of their few account rows
(``operators.joins``), so no task receives a whole hot key through a
shuffle; the other keys are joined normally, where adaptive execution
can still split any remaining skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.columns import (
    account_url, best_name, has_email, reminder_body, reminder_headers, reminder_subject)
from lullwatch.operators.joins import hot_key_sets, skew_aware_lookup

# Outcomes, in the order the guards are applied.
STATUSES = ("unknown_sender", "unknown_recipient", "no_email", "self", "queued")
DEFAULT_LANGUAGE = "en"


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; repeated deliveries are identical rows."""
    return requests.dropDuplicates(["request_id"])


def resolve_recipients(requests: DataFrame, accounts: DataFrame,
                       columns: tuple[str, ...] = ("email", "language"),
                       hot: list | None = None) -> DataFrame:
    """Add ``recipient_id`` (and ``recipient_<column>``) by exact nickname match.

    Case, spaces and Unicode form all matter; a NULL target matches nothing.
    ``hot`` lists the hot target nicknames when the caller already has them.
    """
    recipients = accounts.select(
        F.col("nickname").alias("target_nickname"),
        F.col("id").alias("recipient_id"),
        *[F.col(c).alias(f"recipient_{c}") for c in columns])
    return skew_aware_lookup(requests, recipients, "target_nickname", hot=hot)


def resolve_senders(requests: DataFrame, accounts: DataFrame,
                    profiles: DataFrame | None = None, hot: list | None = None) -> DataFrame:
    """Add ``sender_nickname`` (NULL for an unknown sender) and, given profiles, ``sender_name``.

    The best name is the profile's display name unless NULL or empty, else
    the nickname; a sender without a profile row uses the nickname.
    ``hot`` lists the hot sender ids when the caller already has them.
    """
    senders = accounts.select(F.col("id").alias("sender_id"), F.col("nickname").alias("sender_nickname"))
    if profiles is not None:
        senders = (senders.join(profiles.select(F.col("id").alias("sender_id"), "display_name"),
                                "sender_id", "left")
                          .select("sender_id", "sender_nickname",
                                  best_name(F.col("display_name"), F.col("sender_nickname")).alias("sender_name")))
    return skew_aware_lookup(requests, senders, "sender_id", hot=hot)


def status(sender_known: Column, recipient_id: Column, recipient_email: Column,
           sender_id: Column) -> Column:
    """The first failing guard, or ``queued``.

    Guards, in order: known sender, known recipient, recipient has email,
    sender is not the recipient.
    """
    return (F.when(~sender_known, F.lit("unknown_sender"))
             .when(recipient_id.isNull(), F.lit("unknown_recipient"))
             .when(~has_email(recipient_email), F.lit("no_email"))
             .when(sender_id == recipient_id, F.lit("self"))
             .otherwise(F.lit("queued")))


def request_status(requests: DataFrame, accounts: DataFrame,
                   profiles: DataFrame | None = None) -> DataFrame:
    """De-duplicated requests, resolved, each with one ``status``.

    The hot senders and targets are found together in one pass over the
    requests before either lookup.
    """
    unique_requests = dedupe_requests(requests)
    hot = hot_key_sets(unique_requests, ["sender_id", "target_nickname"])
    resolved = resolve_recipients(
        resolve_senders(unique_requests, accounts, profiles, hot=hot["sender_id"]),
        accounts.select("id", "nickname", "email", "language"), hot=hot["target_nickname"])
    return resolved.withColumn("status", status(
        F.col("sender_nickname").isNotNull(), F.col("recipient_id"),
        F.col("recipient_email"), F.col("sender_id")))


def drop_self_requests(resolved: DataFrame) -> DataFrame:
    """Requests whose sender and recipient are both known and differ."""
    return resolved.where(F.col("sender_id") != F.col("recipient_id"))


def accepted(statused: DataFrame) -> DataFrame:
    """Requests that passed every guard."""
    return statused.where(F.col("status") == "queued")


def template_language(resolved: DataFrame, templates: DataFrame,
                      language: Column | str = "recipient_language",
                      default: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Add ``language``: the recipient's language if a template has it exactly, else the default.

    ``templates`` comes marked for broadcast when its row count allows it
    (see ``plans.reminders.templates_for_join``); it is then joined by hash
    on every task without shuffling the requests, else by a shuffle join.
    """
    language = F.col(language) if isinstance(language, str) else language
    known = templates.select(F.col("language").alias("_known"))
    return (resolved.join(known, language == F.col("_known"), "left")
                    .withColumn("language", F.coalesce(F.col("_known"), F.lit(default)))
                    .drop("_known"))


def localize(resolved: DataFrame, templates: DataFrame,
             default_language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Attach one whole template row: the recipient's language, else the default."""
    chosen = template_language(resolved, templates, default=default_language)
    return chosen.join(templates, "language", "left")


def compose(resolved: DataFrame, templates: DataFrame, base_url: str, domain: str,
            recipient_nickname: Column | str = "target_nickname") -> DataFrame:
    """Render subject, body and headers for requests that carry a template ``language``.

    Subject: the template with the sender's nickname. Body: the template
    with the sender's best name, the sender's nickname and the recipient's
    timeline link, then the footer (nothing when NULL).
    """
    if isinstance(recipient_nickname, str):
        recipient_nickname = F.col(recipient_nickname)
    link = account_url(base_url, recipient_nickname, "/all")
    with_template = resolved.join(templates, "language", "left")
    return with_template.select(
        "*",
        reminder_subject(F.col("subject_template"), F.col("sender_nickname")).alias("subject"),
        reminder_body(F.col("body_template"), F.col("sender_name"), F.col("sender_nickname"), link,
                      F.col("footer")).alias("body"),
        reminder_headers(recipient_nickname, F.col("sender_nickname"), domain).alias("headers"))


OUTBOX_COLUMNS = ("request_id", "sender_id", "recipient_id", "email", "language",
                  "subject", "body", "headers")


def reminder_outbox(requests: DataFrame, accounts: DataFrame, profiles: DataFrame,
                    templates: DataFrame, base_url: str, domain: str,
                    default_language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """One composed message per accepted request (see ``OUTBOX_COLUMNS``)."""
    queued = accepted(request_status(requests, accounts, profiles))
    localized = template_language(queued, templates, default=default_language)
    return (compose(localized, templates, base_url, domain)
            .select("request_id", "sender_id", "recipient_id",
                    F.col("recipient_email").alias("email"), "language",
                    "subject", "body", "headers"))
