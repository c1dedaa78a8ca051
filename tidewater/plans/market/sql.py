"""DuckDB reference queries for the market jobs."""

_VALUE_COLUMNS = ("bid", "ask", "price", "quantity")


def _build_events_cte(validity_check: str = "NOT isnan") -> str:
    bid, ask, price, quantity = (
        f"CASE WHEN {validity_check}({name}) THEN {name} END AS {name}"
        for name in _VALUE_COLUMNS
    )
    return f"""
    p AS (SELECT seq, id, ts_ms, {bid}, {ask}, feed_date FROM prices),
    t AS (SELECT seq, id, ts_ms, {price}, {quantity}, feed_date FROM trades),
    events AS (SELECT 'price' AS event_kind, * FROM p UNION ALL BY NAME SELECT 'trade' AS event_kind, * FROM t)"""


def _latest(
    column: str, alias: str, source: str = "events", keys: tuple[str, ...] = ("id",)
) -> str:
    """Build an as-of join from table `e` to the latest non-null value of `column`."""
    join_condition = " AND ".join(f"e.{key} = {alias}.{key}" for key in keys)
    return f"""
    ASOF LEFT JOIN (
        SELECT {", ".join(keys)}, ts_ms, arg_max({column}, seq) AS value FROM {source}
        WHERE {column} IS NOT NULL AND id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
    ) {alias} ON {join_condition} AND e.ts_ms >= {alias}.ts_ms"""


def _build_latest_row_join(source: str) -> str:
    """Build an as-of join from table `e` to the latest row of `source`, aliased as `m`."""
    return f"""
    ASOF LEFT JOIN (
        SELECT * FROM {source} WHERE id IS NOT NULL AND ts_ms IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, ts_ms ORDER BY seq DESC) = 1
    ) m ON e.id = m.id AND e.ts_ms >= m.ts_ms"""


_LATEST_VALUE_JOINS = "".join(_latest(name, f"last_{name}") for name in _VALUE_COLUMNS)
_FORWARD_FILLED_COLUMNS = ", ".join(
    f"coalesce(e.{name}, last_{name}.value) AS {name}" for name in _VALUE_COLUMNS
)

_SPANS_CTE = """
    spans AS (
        SELECT seq, id, ts_ms AS valid_from_ms, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, seq) AS valid_to_ms,
               bid, ask
        FROM (SELECT DISTINCT * FROM p WHERE id IS NOT NULL AND ts_ms IS NOT NULL))"""

MARKET_MERGE_FILL = f"WITH {_build_events_cte()} SELECT e.id, e.ts_ms AS timestamp, {_FORWARD_FILLED_COLUMNS} FROM events e {_LATEST_VALUE_JOINS}"

MARKET_MERGE_LAST_ROW = f"""
    WITH {_build_events_cte()}
    SELECT e.id, e.ts_ms AS timestamp, m.bid, m.ask, e.price, e.quantity FROM t e {_build_latest_row_join("p")}
    UNION ALL
    SELECT e.id, e.ts_ms, e.bid, e.ask, m.price, m.quantity FROM p e {_build_latest_row_join("t")}"""

TRADES_ASOF_PRICE = f"""
    WITH {_build_events_cte()}
    SELECT e.seq AS trade_seq, e.id, e.ts_ms, e.price, e.quantity,
           m.seq AS price_seq, m.ts_ms AS price_ts_ms, m.bid, m.ask
    FROM t e {_build_latest_row_join("p")}"""

PRICES_ASOF_TRADE = f"""
    WITH {_build_events_cte()}
    SELECT e.seq AS price_seq, e.id, e.ts_ms, e.bid, e.ask,
           m.seq AS trade_seq, m.ts_ms AS trade_ts_ms, m.price, m.quantity
    FROM p e {_build_latest_row_join("t")}"""

PRICES_FILL_FORWARD = f"""
    WITH {_build_events_cte()}
    SELECT e.seq, e.id, e.ts_ms, coalesce(e.bid, b.value) AS bid, coalesce(e.ask, a.value) AS ask
    FROM p e {_latest("bid", "b")} {_latest("ask", "a")}"""

PRICE_VALIDITY_SPANS = f"WITH {_build_events_cte()}, {_SPANS_CTE} SELECT * FROM spans"

PRICE_SPANS_WITH_TRADES = f"""
    WITH {_build_events_cte()}, {_SPANS_CTE}
    SELECT s.seq AS price_seq, s.id, valid_from_ms, valid_to_ms, d.seq AS trade_seq, d.ts_ms AS trade_ts_ms, quantity
    FROM spans s LEFT JOIN (SELECT DISTINCT * FROM t) d
      ON s.id = d.id AND valid_from_ms <= d.ts_ms AND d.ts_ms < coalesce(valid_to_ms, 9223372036854775807)"""

MARKET_EVENTS_IN_TIME_ORDER = f"""
    WITH {_build_events_cte()}
    SELECT row_number() OVER (ORDER BY ts_ms NULLS FIRST, event_kind, seq) - 1 AS row_index,
           event_kind, seq, id, ts_ms, bid, ask, price, quantity
    FROM events"""

MARKET_HOURLY_SNAPSHOTS = f"""
    WITH {_build_events_cte()},
    hours AS (
        SELECT id, ceil(min(ts_ms) / 3600000)::BIGINT AS first_hour, floor(max(ts_ms) / 3600000)::BIGINT AS last_hour
        FROM events WHERE id IS NOT NULL GROUP BY id),
    grid AS (SELECT id, unnest(generate_series(first_hour, last_hour)) * 3600000 AS ts_ms FROM hours)
    SELECT e.id, e.ts_ms AS snapshot_ms, {", ".join(f"last_{name}.value AS {name}" for name in _VALUE_COLUMNS)}
    FROM grid e {_LATEST_VALUE_JOINS}"""

TRADE_COST_BY_HOUR = f"""
    WITH {_build_events_cte("isfinite")},
    counted AS (
        SELECT DISTINCT * FROM t WHERE id IS NOT NULL AND ts_ms IS NOT NULL AND price IS NOT NULL AND quantity > 0),
    costed AS (
        SELECT e.*, abs(e.price - (b.value + a.value) / 2) AS cost
        FROM counted e {_latest("bid", "b")} {_latest("ask", "a")})
    SELECT id, to_timestamp(floor(ts_ms / 3600000) * 3600) AS hour_start, count(*) AS trade_count,
           count(cost) AS quoted_count, sum(quantity) AS volume, sum(price * quantity) / sum(quantity) AS mean_price,
           sum(cost * quantity) / sum(quantity) FILTER (cost IS NOT NULL) AS mean_cost
    FROM costed GROUP BY ALL"""

MARKET_FILL_DAILY_INCREMENTS = f"""
    WITH {_build_events_cte()},
    known AS (
        SELECT events.* REPLACE (days.feed_date AS feed_date)
        FROM events JOIN (SELECT DISTINCT feed_date FROM events) days ON events.feed_date <= days.feed_date)
    SELECT e.event_kind, e.seq, e.id, e.ts_ms, {_FORWARD_FILLED_COLUMNS},
           {" OR ".join(f"(e.{v} IS NULL AND last_{v}.value IS DISTINCT FROM then_{v}.value)" for v in _VALUE_COLUMNS)}
           AS revised
    FROM (SELECT DISTINCT * FROM events) e {_LATEST_VALUE_JOINS}
    {"".join(_latest(name, f"then_{name}", "known", ("id", "feed_date")) for name in _VALUE_COLUMNS)}"""

STREAM_MARKET_STATE = f"""
    SELECT id, max(ts_ms) AS last_ts_ms,
           {", ".join(f"arg_max({name}, (ts_ms, seq)) FILTER (NOT isnan({name})) AS {name}" for name in _VALUE_COLUMNS)}
    FROM (FROM prices UNION ALL BY NAME FROM trades) WHERE id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY id"""
