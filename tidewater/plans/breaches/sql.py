"""DuckDB reference queries for the breach jobs that do not train a model."""

REPORTS_CTE = r"""
    reports AS (
        SELECT *, CASE WHEN regexp_full_match(breach_month_end_date, '\d{4}-\d\d-\d\d')
                       THEN try_cast(breach_month_end_date AS DATE) END AS day,
               month(day)::INTEGER AS month, year(day)::INTEGER AS year
        FROM breach_counts),
    dated AS (SELECT * FROM reports WHERE day IS NOT NULL)"""


def _sector_encoding_cte(source: str) -> str:
    return f"""
    sectors AS (
        SELECT sector, row_number() OVER (ORDER BY sector) - 1 AS code
        FROM (SELECT DISTINCT sector FROM {source} WHERE count_victims IS NOT NULL AND sector IS NOT NULL)),
    coded AS (
        SELECT *, coalesce(code, (SELECT count(*) FROM sectors))::INTEGER AS sector_code
        FROM {source} LEFT JOIN sectors USING (sector))"""


def _minmax_scale_sql(name: str) -> str:
    min_sql, max_sql = (
        f"{agg_func}({name}) FILTER (count_victims IS NOT NULL) OVER ()"
        for agg_func in ("min", "max")
    )
    return f"({name} - {min_sql}) / greatest({max_sql} - {min_sql}, 1)"


BREACH_FEATURE_VECTORS = f"""
    WITH {REPORTS_CTE}, {_sector_encoding_cte("reports")}
    SELECT row_id, month, year, sector_code,
           CASE WHEN day IS NOT NULL THEN [month, year, sector_code]::DOUBLE[] END AS features, count_victims
    FROM coded"""

BREACH_MINMAX_SCALE = f"""
    WITH {REPORTS_CTE}, {_sector_encoding_cte("dated")}
    SELECT row_id, {_minmax_scale_sql("month")} AS month_scaled, {_minmax_scale_sql("year")} AS year_scaled,
           {_minmax_scale_sql("sector_code")} AS sector_scaled
    FROM coded"""

BREACH_ONE_HOT_ALIGNED = """
    WITH flagged AS (
        SELECT row_id, ['sector_' || sector, 'region_' || region] AS own, (
            SELECT list_concat(
                list_sort(list_distinct(list('sector_' || sector))),
                list_sort(list_distinct(list('region_' || region))))
            FROM breach_counts WHERE count_victims IS NOT NULL) AS names
        FROM breach_counts)
    SELECT row_id, [list_contains(own, name)::INTEGER FOR name IN names] AS flags,
           [name FOR name IN names IF list_contains(own, name)] AS set_columns
    FROM flagged"""

BREACH_ORDERED_SPLIT = """
    SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_index,
           CASE WHEN row_index < count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS subset
    FROM breach_counts WHERE count_victims IS NOT NULL"""

FORECAST_TOTALS = f"""
    WITH {REPORTS_CTE},
    means AS (
        SELECT sector, month, greatest(floor(avg(count_victims)) - 1, 0) AS forecast
        FROM dated WHERE count_victims IS NOT NULL GROUP BY ALL)
    SELECT coalesce(strftime(day, '%Y-%m'), 'all') AS period, count(*) AS row_count,
           count(*) - count(forecast) AS unscored_count, coalesce(sum(forecast), 0)::BIGINT AS total_victims
    FROM dated LEFT JOIN means USING (sector, month) WHERE count_victims IS NULL
    GROUP BY ROLLUP (strftime(day, '%Y-%m'))"""

REGRESSION_ERRORS = f"""
    WITH {REPORTS_CTE},
    predicted AS (
        SELECT year, count_victims, count_victims - avg(count_victims) OVER (
            PARTITION BY sector ORDER BY year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS error
        FROM dated WHERE sector IS NOT NULL AND count_victims IS NOT NULL)
    SELECT year, count(*) AS row_count, avg(abs(error)) AS mae, avg(error * error) AS mse,
           1 - mse / nullif(var_pop(count_victims), 0) AS r2
    FROM predicted WHERE error IS NOT NULL GROUP BY year"""
