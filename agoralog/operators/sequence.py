"""Per-user event sequences: previous auth event, auth gaps and login sessions.

Every rule here needs, for each event, the same user's latest login or logout
strictly earlier in ``(log_time, event_type)`` order. A plain window
partitioned by ``user_id`` would put a whole account's history in one task,
and a single service account can hold a large share of the log. The scan is
therefore done in two levels, like a parallel prefix scan:

1. rows are hash-partitioned by an exact ``(user_id, day, hour)`` bucket key
   and each bucket runs its own ordered window (no window partition holds
   more than one account-hour);
2. each bucket's last auth event is aggregated, from the same shuffle, to a
   small ``(user_id, day, hour)`` table, where a window over the account's
   buckets gives the carry-in from earlier buckets;
3. the carry-in is joined back on the bucket key alone, so only the small
   table moves, and the in-bucket result falls back to it.

:func:`ranked_previous_auth` also makes the one-row-per-``(user_id,
log_time)`` choice in the same shuffle and sort; :func:`with_previous_auth`
takes rows already unique per key (see :func:`keep_first_per_key`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agoralog.functions.columns import is_auth, micros_between, seconds_between
from agoralog.operators.validation_sql import validated_sql
from agoralog.schemas import EVENT_TYPES, LOG_COLUMNS

BUCKET = ("user_id", "_day", "_hour")


def with_buckets(rows: DataFrame) -> DataFrame:
    """Add the bucket columns ``_day`` and ``_hour`` of ``log_time``, and the bucket key ``_bucket``.

    ``_bucket`` encodes ``(user_id, _day, _hour)`` exactly in one non-NULL
    string (a NULL part has its own code), so one column identifies a
    bucket: rows are shuffled by it, windows partition by it, and the
    carry-in join uses it as its only key, so the log keeps its partitioning
    and only the small carry-in table moves.
    """
    if "_bucket" in rows.columns:
        return rows
    out = rows
    if "_day" not in out.columns:
        out = out.withColumn("_day", F.to_date("log_time"))
    if "_hour" not in out.columns:
        out = out.withColumn("_hour", F.hour("log_time"))
    key = F.concat_ws(
        "|",
        F.coalesce(F.concat(F.lit("u"), F.col("user_id")), F.lit("n")),
        F.coalesce(F.col("_day").cast("string"), F.lit("n")),
        F.coalesce(F.col("_hour").cast("string"), F.lit("n")),
    )
    return out.withColumn("_bucket", key)


def _key_order() -> list[Column]:
    """Which of the rows sharing ``(user_id, log_time)`` is kept: earliest arrival, then least type.

    Remaining ties are broken on the other columns so the choice is repeatable.
    """
    return [
        F.col("loaded_at").asc_nulls_last(),
        F.col("event_type").asc_nulls_last(),
        F.col("object_type").asc_nulls_first(),
        F.col("object_id").asc_nulls_first(),
        F.col("server_response").asc_nulls_first(),
        F.col("response_details").asc_nulls_first(),
    ]


# Event types in ascending string order, coded by position; any other value
# sorts after them. Rows eligible for the key choice carry a listed type.
_TYPES_IN_ORDER = tuple(sorted(EVENT_TYPES))
_TYPE_CODE = {t: i for i, t in enumerate(_TYPES_IN_ORDER)}
_TYPE_SLOTS = 16
EPOCH = dt.datetime(1970, 1, 1)
# Arrival micros of a row with no loaded_at: after every real arrival.
_NO_ARRIVAL = 2**58


def _packed_arrival_and_type() -> Column:
    """``loaded_at`` micros (NULL last) times 16 plus the event type's code: orders as the key order's first two columns."""
    code = F.lit(_TYPE_SLOTS - 1)
    for t in reversed(_TYPES_IN_ORDER):
        code = F.when(F.col("event_type") == t, F.lit(_TYPE_CODE[t])).otherwise(code)
    arrival = F.coalesce(
        F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("loaded_at")), F.lit(_NO_ARRIVAL)
    )
    return arrival * _TYPE_SLOTS + code


def keep_first_per_key(rows: DataFrame) -> DataFrame:
    """One row per ``(user_id, log_time)``: earliest ``loaded_at``, then least ``event_type``.

    The rows are shuffled once by the bucket key; sequence windows that
    follow reuse that partitioning and this sort order.
    """
    return rank_per_key(rows).filter("_rank = 1").drop("_rank")


def rank_per_key(rows: DataFrame, eligible: Column | None = None) -> DataFrame:
    """Rows with ``_rank``: 1 for the row :func:`keep_first_per_key` keeps, 2.. for the others.

    With ``eligible``, rows where it is false sort after every eligible row of
    their key, so the ranks of eligible rows are their ranks among eligible
    rows alone; the other rows ride along in the same shuffle.
    """
    bucketed = with_buckets(rows).repartition("_bucket")
    order = _key_order()
    if eligible is not None:
        order.insert(0, F.when(eligible, F.lit(0)).otherwise(F.lit(1)).asc())
    window = Window.partitionBy("_bucket", *BUCKET, "log_time").orderBy(*order)
    return bucketed.withColumn("_rank", F.row_number().over(window))


def _auth_struct(eligible: Column | None = None, event_type: Column | None = None) -> Column:
    et = F.col("event_type") if event_type is None else event_type
    cond = is_auth(et)
    if eligible is not None:
        cond = cond & eligible
    return F.when(cond, F.struct(F.col("log_time").alias("time"), et.alias("type")))


def _carry_in(buckets: DataFrame) -> DataFrame:
    """From ``(_bucket, user_id, _day, _hour, _last)``: the latest auth event of earlier buckets.

    The window runs over one account's buckets (at most 24 a day), so even
    the busiest account is bounded by the calendar.
    """
    earlier = Window.partitionBy("user_id").orderBy("_day", "_hour").rowsBetween(Window.unboundedPreceding, -1)
    return buckets.select("_bucket", *BUCKET, F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))


def _join_carry(rows: DataFrame, carry: DataFrame) -> DataFrame:
    """Left-join the carry-in on ``_bucket``: the rows keep their partitioning, the small table moves."""
    extra = ["username"] if "username" in carry.columns else []
    return rows.join(carry.select("_bucket", "_carry", *extra), "_bucket", "left")


def _finish(joined: DataFrame, lookback_days: int | None, prefix: str) -> DataFrame:
    prev = F.coalesce(F.col("_prev_in"), F.col("_carry"))
    if lookback_days is not None:
        prev = F.when(F.to_date(prev["time"]) >= F.date_sub(F.col("_day"), lookback_days), prev)
    return (
        joined.withColumn("_prev", prev)
        .withColumn(f"{prefix}_type", F.col("_prev.type"))
        .withColumn(f"{prefix}_time", F.col("_prev.time"))
        .drop("_auth", "_prev_in", "_carry", "_prev")
    )


def _in_bucket_previous(rows: DataFrame, kept: Column | None) -> DataFrame:
    rows = rows.withColumn("_auth", _auth_struct(kept))
    # The bucket parts are redundant with ``_bucket`` but keep every column
    # the carry-in reads alive on this side too, so both sides of the plan
    # read the same shuffle output.
    in_bucket = (
        Window.partitionBy("_bucket", *BUCKET).orderBy("log_time").rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumn("_prev_in", F.last("_auth", ignorenulls=True).over(in_bucket))


def ranked_previous_auth(
    rows: DataFrame,
    lookback_days: int | None = None,
    valid: Column | None = None,
    prefix: str = "prev_auth",
    users: DataFrame | None = None,
) -> DataFrame:
    """Key choice and previous login or logout in one shuffle of the rows.

    Every input row comes back with ``_rank`` (1 for the row kept for its
    ``(user_id, log_time)``, among ``valid`` rows when given) and
    ``<prefix>_type``/``<prefix>_time``, which are meaningful for kept rows:
    the account's latest earlier kept login or logout.

    The rows are shuffled once by bucket. One sort serves the key-choice
    window and the in-bucket scan. The carry-in from earlier buckets comes
    from hash aggregates over the same shuffle output (the kept row of each
    key as the least key-order struct, then the bucket's last auth event),
    so the log is neither read nor sorted twice.

    With ``users``, every row also gets the account's ``username`` (NULL for
    an unknown account). The lookup joins the one-row-per-account-hour
    carry-in table, which reaches the rows through the bucket join anyway,
    so the log is not shuffled by account for it.
    """
    bucketed = with_buckets(rows).repartition("_bucket")
    order = _key_order()
    if valid is not None:
        order.insert(0, F.when(valid, F.lit(0)).otherwise(F.lit(1)).asc())
    # Same leading keys as the in-bucket window, so one sort serves both.
    rank_window = Window.partitionBy("_bucket", *BUCKET, "log_time").orderBy(*order)
    ranked = bucketed.withColumn("_rank", F.row_number().over(rank_window))
    kept = F.col("_rank") == 1 if valid is None else (valid & (F.col("_rank") == 1))
    ranked = _in_bucket_previous(ranked, kept)

    # The carry-in needs only the event type of each key's kept row, which
    # the first two key-order columns decide (rows tied on both share the
    # type). Both are packed into one long, so the kept type is a plain
    # ``min`` and the bucket's last login or logout a plain ``max``: hash
    # aggregates over the shared shuffle, with no second sort of the log.
    packed = _packed_arrival_and_type()
    # Reading every log column here (the test always holds) keeps them all
    # alive on this side as on the ranked side, so both read the one shuffle
    # of the log instead of scanning and shuffling it twice.
    shared = F.lit(True)
    for c in ("object_type", "object_id", "server_response", "response_details"):
        shared = shared & (F.col(c).isNull() | F.col(c).isNotNull())
    first = F.when(shared if valid is None else (valid & shared), packed)
    per_key = bucketed.groupBy("_bucket", *BUCKET, "log_time").agg(F.min(first).alias("_first"))
    kept_code = F.pmod(F.col("_first"), F.lit(_TYPE_SLOTS))
    auth_code = F.when(kept_code == _TYPE_CODE["login"], F.lit(0)).when(kept_code == _TYPE_CODE["logout"], F.lit(1))
    last_auth = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("log_time")) * 2 + auth_code
    per_bucket = per_key.groupBy("_bucket", *BUCKET).agg(F.max(last_auth).alias("_packed_last"))
    parity = F.pmod(F.col("_packed_last"), F.lit(2))
    micros = F.expr("(_packed_last - pmod(_packed_last, 2)) div 2")
    last = F.when(
        F.col("_packed_last").isNotNull(),
        F.struct(
            F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH).cast("timestamp_ntz")).alias("time"),
            F.when(parity == 1, F.lit("logout")).otherwise(F.lit("login")).alias("type"),
        ),
    )
    buckets = per_bucket.select("_bucket", *BUCKET, last.alias("_last"))
    carry = _carry_in(buckets)
    if users is not None:
        carry = carry.join(users.select("user_id", "username"), "user_id", "left")
    return _finish(_join_carry(ranked, carry), lookback_days, prefix)


def with_previous_auth(
    keyed: DataFrame,
    lookback_days: int | None = None,
    prefix: str = "prev_auth",
    eligible: Column | None = None,
) -> DataFrame:
    """Add ``<prefix>_type`` and ``<prefix>_time``: the user's latest earlier login or logout.

    ``lookback_days=None`` looks back without limit; ``lookback_days=1``
    ignores a predecessor dated before the row's previous calendar day.
    The rows that count as predecessors (all, or those where ``eligible``
    holds) must be unique per ``(user_id, log_time)``, so ordering by
    ``log_time`` alone equals ordering by ``(log_time, event_type)``. Rows
    outside ``eligible`` get a value too, which the caller ignores. For rows
    not yet reduced to one per key, :func:`ranked_previous_auth` does both
    steps with a single read of the rows.
    """
    rows = _in_bucket_previous(with_buckets(keyed), eligible)
    buckets = with_buckets(keyed).groupBy("_bucket", *BUCKET).agg(F.max(_auth_struct(eligible)).alias("_last"))
    return _finish(_join_carry(rows, _carry_in(buckets)), lookback_days, prefix)


def previous_auth_event(keyed: DataFrame, lookback_days: int | None = None) -> DataFrame:
    """Every input row with ``prev_auth_type`` and ``prev_auth_time``."""
    out = with_previous_auth(keyed, lookback_days)
    return out.select(*LOG_COLUMNS, "prev_auth_type", "prev_auth_time")


def session_flag() -> Column:
    """A logout whose previous auth event (within the lookback) is a login."""
    return (F.col("event_type") == "logout") & F.coalesce(F.col("prev_auth_type") == "login", F.lit(False))


def sessions_from_context(ctx: DataFrame) -> DataFrame:
    """Sessions of rows already carrying ``prev_auth_*`` columns."""
    return ctx.filter(session_flag()).select(
        "user_id",
        F.col("prev_auth_time").alias("login_time"),
        F.col("log_time").alias("logout_time"),
        F.to_date("log_time").alias("day"),
        seconds_between(F.col("prev_auth_time"), F.col("log_time")).alias("duration_sec"),
    )


def sessions(keyed: DataFrame, lookback_days: int | None = 1) -> DataFrame:
    """One row per logout whose previous auth event is a login.

    Of two logins in a row the later opens the session; a login never
    followed by a logout gives no row; responses do not matter.
    """
    return sessions_from_context(with_previous_auth(keyed, lookback_days))


def auth_gaps_from_context(ctx: DataFrame) -> DataFrame:
    """Auth rows of a context with unbounded ``prev_auth_*``, with the gap back to the previous one."""
    return ctx.filter(is_auth("event_type")).select(
        "user_id",
        "log_time",
        "event_type",
        F.col("prev_auth_type").alias("prev_event_type"),
        seconds_between(F.col("prev_auth_time"), F.col("log_time")).alias("gap_sec"),
    )


def auth_gaps(keyed: DataFrame) -> DataFrame:
    """Time from each login or logout back to the same user's previous one."""
    auth_rows = with_buckets(keyed).filter(is_auth("event_type"))
    return auth_gaps_from_context(with_previous_auth(auth_rows, None))


def auth_gap_micros(auth_rows: DataFrame) -> DataFrame:
    """Consecutive auth pairs of a user: ``(user_id, log_time, prev_time, gap_micros)``."""
    ctx = with_previous_auth(with_buckets(auth_rows).filter(is_auth("event_type")), None)
    return ctx.filter(F.col("prev_auth_time").isNotNull()).select(
        "user_id",
        "log_time",
        F.col("prev_auth_time").alias("prev_time"),
        micros_between(F.col("prev_auth_time"), F.col("log_time")).alias("gap_micros"),
    )


def _prelude(lookback_days):
    return "WITH " + validated_sql(period=False, lookback_days=lookback_days)


# Sessions of the whole log, one-day lookback.
SESSIONS_SQL = (
    _prelude(1)
    + """
SELECT user_id, prev_time AS login_time, log_time AS logout_time, CAST(log_time AS DATE) AS day,
       date_diff('microsecond', prev_time, log_time) / 1000000.0 AS duration_sec
FROM pk WHERE event_type = 'logout' AND prev_type = 'login'"""
)

# Gaps between consecutive logins/logouts of each user.
AUTH_GAPS_SQL = (
    _prelude(None)
    + """
SELECT user_id, log_time, event_type,
  lag(event_type) OVER w AS prev_event_type,
  date_diff('microsecond', lag(log_time) OVER w, log_time) / 1000000.0 AS gap_sec
FROM k WHERE event_type IN ('login', 'logout')
WINDOW w AS (PARTITION BY user_id ORDER BY log_time, event_type)"""
)
