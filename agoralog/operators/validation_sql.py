"""Plain DuckDB SQL definition of the validated event log, used to check the Spark plans."""

from __future__ import annotations


def validated_sql(period: bool, lookback_days: int | None, source: str = "logs") -> str:
    """DuckDB CTEs ending in ``v``: the validated rows, with ``prev_type``/``prev_time``.

    Written as the plain definition (one unbounded window per user) so it
    checks the bucketed scan of :mod:`agoralog.operators.sequence`. With ``period`` the rows are those of the
    ``bounds`` CTE's observed period plus the day before; the caller's SQL
    supplies nothing else. Tables are the views ``logs`` (or ``source``) and ``users``.
    """
    window = (
        "AND l.log_time >= b.start_day - INTERVAL 1 DAY AND l.log_time < b.end_day + INTERVAL 1 DAY"
        if period
        else ""
    )
    keep = "TRUE" if lookback_days is None else f"CAST(ptime AS DATE) >= CAST(log_time AS DATE) - {int(lookback_days)}"
    return f"""
bounds AS (
  SELECT min(CAST(log_time AS DATE)) AS start_day, max(CAST(log_time AS DATE)) AS end_day
  FROM {source} WHERE loaded_at >= log_time AND loaded_at <= log_time + INTERVAL 14 DAY
),
s1 AS (
  SELECT l.user_id, l.event_type, l.object_type, l.object_id, l.server_response,
         l.response_details, l.log_time, l.loaded_at
  FROM {source} l, bounds b
  WHERE l.user_id IS NOT NULL AND l.log_time IS NOT NULL AND l.response_details IS NOT NULL
    AND l.event_type IN ('first_visit', 'registration', 'login', 'logout', 'create_topic',
                         'view_topic', 'delete_topic', 'write_message')
    AND l.server_response IN ('success', 'error')
    AND (l.object_type IS NULL OR l.object_type IN ('topic', 'message'))
    {window}
),
k AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, log_time
      ORDER BY loaded_at, event_type, object_type NULLS FIRST, object_id NULLS FIRST,
               server_response NULLS FIRST, response_details NULLS FIRST) AS rn
    FROM s1) WHERE rn = 1
),
p AS (
  SELECT k.*,
    last_value(CASE WHEN event_type IN ('login', 'logout') THEN event_type END IGNORE NULLS) OVER w AS pt,
    last_value(CASE WHEN event_type IN ('login', 'logout') THEN log_time END IGNORE NULLS) OVER w AS ptime
  FROM k
  WINDOW w AS (PARTITION BY user_id ORDER BY log_time, event_type
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
pk AS (
  SELECT * EXCLUDE (pt, ptime),
    CASE WHEN {keep} THEN pt END AS prev_type,
    CASE WHEN {keep} THEN ptime END AS prev_time
  FROM p
),
v AS (
  SELECT pk.*, u.username FROM pk LEFT JOIN users u ON u.user_id = pk.user_id
  WHERE NOT (pk.event_type = 'logout' AND coalesce(pk.prev_type = 'logout', FALSE))
    AND NOT (pk.event_type = 'create_topic' AND u.username IS NULL)
)"""
