"""Staff accounts: adding accounts unless the email exists, deciding logins, and checking staff requests against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.functions.paths import without_query
from sokoflow.plans.latest import micros, with_latest
from sokoflow.plans.numbering import max_or_zero, number_rows
from sokoflow.sources.tables import read_tables

ACCOUNT_COLUMNS = ["id", "email", "password_hash", "created_at"]
SESSION_HOURS = 8  # how long a staff login stays valid
STAFF_ROUTES = "/api/admin/"
LOGIN_ROUTE = "/api/admin/login"


def insert_if_absent(accounts: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add candidate accounts (email, password_hash, created_at) whose email is not stored yet.

    The stored row wins; among candidates the first by (created_at, email) per email is added.
    Returns (next accounts table, one outcome row per candidate: email, outcome inserted or exists).
    """
    # Null times sort first; the ordering key itself is never null, so no candidate is skipped.
    first_key = F.struct(F.col("created_at").isNotNull(), F.col("created_at"), F.col("password_hash"))
    firsts = candidates.groupBy("email").agg(F.min_by(F.struct("password_hash", "created_at"), first_key).alias("__c"))
    fresh = firsts.join(accounts.select("email"), "email", "left_anti").select("email", "__c.password_hash", "__c.created_at")
    base = max_or_zero(accounts, "id")
    new_rows = number_rows(fresh, [F.col("created_at").asc_nulls_first(), F.col("email")], name="__rank", start=base + 1).select(
        F.col("__rank").alias("id"), "email", "password_hash", "created_at"
    )
    outcome = candidates.select("email").join(fresh.select("email", F.lit("inserted").alias("outcome")), "email", "left").select(
        "email", F.coalesce("outcome", F.lit("exists")).alias("outcome")
    )
    return accounts.select(*ACCOUNT_COLUMNS).unionByName(new_rows), outcome


def staff_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests on staff routes (``/api/admin/``) with whether their actor is a known account id."""
    staff = requests.filter(F.col("path").startswith(STAFF_ROUTES)).dropDuplicates(["seq"])
    ids = accounts.select(F.col("id").alias("actor_id"), F.lit(True).alias("known_account"), "email")
    return staff.join(ids, "actor_id", "left").select(
        "seq", "ts", "client", "method", "path", "actor_id", "email", F.coalesce("known_account", F.lit(False)).alias("known_account")
    )


def login_accounts(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Login attempts with the account whose email is exactly the one typed, case included, if there is any."""
    ids = accounts.select("email", F.col("id").alias("account_id"))
    return logins.dropDuplicates(["seq"]).join(ids, "email", "left").select(
        "seq", "ts", "client", "email", "account_id", F.col("account_id").isNotNull().alias("known_account")
    )


def check_logins(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each login with its account, found by the exact email (the lowest id if several share it), and whether the password fits."""
    by_email = accounts.groupBy("email").agg(F.min_by(F.struct("id", "password_hash"), "id").alias("__a"))
    fits = F.coalesce(F.col("password_hash") == F.col("__a.password_hash"), F.lit(False))
    tried = logins.select("seq", "ts", "email", "password_hash").distinct().join(by_email, "email", "left")
    return tried.select(
        "seq", "ts", F.col("__a.id").alias("account_id"), fits.alias("accepted"),
        F.when(F.col("__a").isNull(), "unknown_email").when(~fits, "wrong_password").alias("reason"),
    )


def staff_access_audit(requests: DataFrame, logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every staff request (logins aside) with the login whose session covers it, or why none does.

    An accepted login opens a session of ``SESSION_HOURS`` for its account. If the latest login before a
    request has run out, so have all earlier ones, so only that one is looked up.
    """
    path = F.col("path")
    staff = requests.filter(path.startswith(STAFF_ROUTES) & (without_query(path) != LOGIN_ROUTE)).select("seq", "ts", "path", "actor_id").distinct()
    opened = check_logins(logins, accounts).filter("accepted").select(
        F.col("account_id").alias("actor_id"), micros(F.col("ts")).alias("at"), F.col("seq").alias("tie"), F.struct("seq", "ts").alias("login")
    )
    length = SESSION_HOURS * 3600 * 1_000_000
    r = with_latest(staff.select("seq", "ts", "actor_id", micros(F.col("ts")).alias("at")), opened, "actor_id", "login", length)
    r = r.join(accounts.select(F.col("id").alias("actor_id"), F.lit(True).alias("known")).distinct(), "actor_id", "left")
    covered = F.col("known") & (F.col("at") < F.unix_micros("login.ts") + length)
    verdict = (
        F.when(F.col("actor_id").isNull(), "no_token").when(F.col("known").isNull(), "unknown_account").when(covered, "allowed").otherwise("no_session")
    )
    return r.select("seq", "ts", "actor_id", verdict.alias("verdict"), F.when(covered, F.col("login.seq")).alias("login_seq"))


def run_staff_login_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_logins(*read_tables(spark, base_dir, "admin_logins", "admin_users")).drop("ts")


def run_staff_access_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return staff_access_audit(*read_tables(spark, base_dir, "api_requests", "admin_logins", "admin_users"))


def run_login_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return login_accounts(*read_tables(spark, base_dir, "admin_logins", "admin_users"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LOGINS_CTE = """
logins AS (
  SELECT l.seq, l.ts, a.id AS account_id, coalesce(l.password_hash = a.password_hash, false) AS accepted
  FROM (SELECT DISTINCT seq, ts, email, password_hash FROM admin_logins) l
  LEFT JOIN (SELECT DISTINCT ON (email) * FROM admin_users ORDER BY email, id) a ON l.email = a.email
)"""

STAFF_LOGIN_CHECK_SQL = f"""
WITH {_LOGINS_CTE}
SELECT seq, account_id, accepted,
       CASE WHEN account_id IS NULL THEN 'unknown_email' WHEN NOT accepted THEN 'wrong_password' END AS reason
FROM logins
"""

STAFF_ACCESS_AUDIT_SQL = f"""
WITH {_LOGINS_CTE},
r AS (
  SELECT DISTINCT seq, ts, actor_id FROM api_requests
  WHERE starts_with(path, '/api/admin/') AND split_part(path, '?', 1) <> '/api/admin/login'
), s AS (
  SELECT r.seq, max_by(l.seq, (l.ts, l.seq)) AS login_seq
  FROM r JOIN logins l ON l.accepted AND l.account_id = r.actor_id AND r.ts >= l.ts AND r.ts < l.ts + INTERVAL 8 HOUR
  GROUP BY r.seq
)
SELECT r.seq, r.ts, r.actor_id,
       CASE WHEN r.actor_id IS NULL THEN 'no_token' WHEN r.actor_id NOT IN (SELECT id FROM admin_users) THEN 'unknown_account'
            WHEN s.login_seq IS NOT NULL THEN 'allowed' ELSE 'no_session' END AS verdict, s.login_seq
FROM r LEFT JOIN s USING (seq)
"""
