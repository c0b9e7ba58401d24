"""SQL building blocks that state, in plain SQL over the raw source tables, what the jobs compute.

They are written for DuckDB with the source tables registered as views under
their own names, and serve as independent checks of the Spark jobs.
"""

# Clean daily rows: day-first dates, latest export per (site_id, zone_id, date); remaining ties
# go to the larger value of each further column in table order, so the winner never depends on input order.
CLEAN_DAILY_CTE = """
presence_parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) END AS date
    FROM presence_days
),
presence_ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY site_id, zone_id, date) AS n_versions,
           row_number() OVER (PARTITION BY site_id, zone_id, date
                              ORDER BY exported_at DESC, total DESC NULLS LAST, bookings DESC NULLS LAST,
                                       d1 DESC NULLS LAST,
                                       d2 DESC NULLS LAST,
                                       d3 DESC NULLS LAST,
                                       d4 DESC NULLS LAST,
                                       public_holiday DESC NULLS LAST,
                                       bridge_day DESC NULLS LAST,
                                       holiday DESC NULLS LAST,
                                       weekday_name DESC NULLS LAST,
                                       week DESC NULLS LAST,
                                       year DESC NULLS LAST,
                                       week_label DESC NULLS LAST,
                                       temp DESC NULLS LAST,
                                       rain DESC NULLS LAST,
                                       strike_other DESC NULLS LAST,
                                       strike_national DESC NULLS LAST,
                                       strike_rail DESC NULLS LAST,
                                       strike_prof DESC NULLS LAST) AS rn
    FROM presence_parsed
    WHERE date IS NOT NULL
),
clean AS (
    SELECT site_id, zone_id, date, total, d1, d2, d3, d4, public_holiday, bridge_day, holiday,
           lower(trim(weekday_name)) AS weekday_name,
           CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
           CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
           strike_other, strike_national, strike_rail, strike_prof, bookings, exported_at, n_versions,
           week, year, week_label
    FROM presence_ranked
    WHERE rn = 1
),
clean_wd AS (
    SELECT *, isodow(date) - 1 AS dow, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start
    FROM clean
    WHERE isodow(date) <= 5
)
"""

# Weekly curves of complete weeks with no missing total, temp, rain or bookings.
WEEKLY_CURVES_CTE = CLEAN_DAILY_CTE + """,
week_rows AS (
    SELECT site_id, zone_id, week_start, count(*) AS n_days,
           count(*) FILTER (WHERE total IS NULL OR temp IS NULL OR rain IS NULL OR bookings IS NULL) AS n_null,
           list(CAST(total AS DOUBLE) ORDER BY dow) AS total_curve,
           list(temp ORDER BY dow) AS temp_curve,
           list(rain ORDER BY dow) AS rain_curve,
           list(CAST(bookings AS DOUBLE) ORDER BY dow) AS bookings_curve
    FROM clean_wd
    GROUP BY site_id, zone_id, week_start
),
curves AS (
    SELECT site_id, zone_id, week_start,
           CAST(row_number() OVER (PARTITION BY site_id, zone_id ORDER BY week_start) - 1 AS INTEGER) AS week_index,
           total_curve, temp_curve, rain_curve, bookings_curve
    FROM week_rows
    WHERE n_days = 5 AND n_null = 0
)
"""

# Complete weeks by total only (all five days present, total non-null), numbered 1..n.
TOTAL_WEEKS_CTE = CLEAN_DAILY_CTE + """,
total_weeks_raw AS (
    SELECT site_id, zone_id, week_start, count(*) AS n_days,
           count(*) FILTER (WHERE total IS NULL) AS n_null,
           list(CAST(total AS DOUBLE) ORDER BY dow) AS total_curve
    FROM clean_wd
    GROUP BY site_id, zone_id, week_start
),
total_weeks AS (
    SELECT site_id, zone_id, week_start, total_curve,
           row_number() OVER (PARTITION BY site_id, zone_id ORDER BY week_start) AS week_no,
           count(*) OVER (PARTITION BY site_id, zone_id) AS n_weeks
    FROM total_weeks_raw
    WHERE n_days = 5 AND n_null = 0
)
"""
