"""Shared Spark session and input tables for the tests.

Test data comes from the folder named by TEST_DATA_DIR, which holds the
tables at three scales in sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from lullwatch.sources import schemas


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lullwatch-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="lullwatch-run-")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


SIGNUP = ts("2020-01-01 00:00:00")
REQUESTED = ts("2024-05-01 09:00:00")

# Made-up identities for the edge cases: the cutoff boundary, month-end
# clamping, ties, falsy emails, a future post, and broken links between
# profiles, accounts and notices.
IDENTITIES = [
    # id, in, nickname, display_name, email, language, activity
    (1, "both", "ada", "Ada A", "ada@example.org", "en", ["2023-01-01 00:00:00", "2024-05-01 00:00:00"]),
    (2, "both", "bo", None, "bo@example.org", "de", ["2024-02-28 23:59:59"]),
    (3, "both", "cy", "", "cy@example.org", None, ["2024-02-29 00:00:00"]),
    (4, "both", "di", "Di D", None, "en", []),
    (5, "both", "ed", "Ed E", "", "en", [None]),
    (6, "both", "flo", "Flo F", "0", "en", ["2023-06-01 12:00:00"]),
    (7, "both", "gus", "Gus G", "gus@example.org", "xx", ["2023-06-01 12:00:00", "2023-06-01 12:00:00"]),
    (8, "profiles", "hal", "Hal H", None, None, ["2020-01-01 00:00:00"]),
    (9, "both", "ivy", "Ivy I", "ivy@example.org", "en", ["2025-01-01 00:00:00"]),
    (10, "accounts", "jo", None, "jo@example.org", "en", []),
    (99, "neither", None, None, None, None, ["2020-01-01 00:00:00"]),
]

# Made-up reminder clicks: request_id, sender_id, target_nickname.
REQUESTS = [
    (1, 1, "bo"), (2, 1, "bo"), (3, 1, "ada"), (4, 1, "ed"), (5, 1, "flo"), (6, 4, "di"),
    (7, 1, "hal"), (8, 1, "BO"), (9, None, "zed"), (10, 2, "cy"), (11, 3, "gus"),
]

TEMPLATES = [
    ("en", "A note from %1$s", "%1$s [%2$s] misses your updates. Visit %3$s", " (automated message)"),
    ("de", "Nachricht von %1$s", "Besuche %3$s, denn %1$s [%2$s] vermisst dich.", None),
]


def write_edge_tables(spark, folder: str) -> str:
    """Write the edge-case tables as Parquet files into ``folder``."""
    profiles, accounts, notices = [], [], []
    notice_id = 0
    for ident, where, nick, display, email, lang, posts in IDENTITIES:
        if where in ("both", "profiles"):
            profiles.append((ident, nick, display, None, None, None, SIGNUP, SIGNUP))
        if where in ("both", "accounts"):
            accounts.append((ident, nick, email, lang, None, SIGNUP))
        for i, post in enumerate(posts):
            notice_id += 1
            created = ts(post) if post else None
            stored = created or SIGNUP
            row = (notice_id, ident, created, stored, "hello", "web")
            notices.append(row)
            if ident == 7 and i == 1:
                notices.append(row)  # the same notice delivered twice
    requests = [(rid, sid, target, REQUESTED) for rid, sid, target in REQUESTS]
    for name, rows in (("profiles", profiles), ("accounts", accounts), ("notices", notices),
                       ("reminder_requests", requests), ("mail_templates", TEMPLATES)):
        spark.createDataFrame(rows, schemas.BY_NAME[name]).coalesce(1) \
            .write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="session")
def edge_dir(spark):
    return write_edge_tables(spark, tempfile.mkdtemp(prefix="lullwatch-edge-"))
