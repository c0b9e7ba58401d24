"""Daily-table jobs: ingestion, enrichment, calendar keys, positions, lags and splits.

Each job takes a Spark session and the folder holding the source tables and
returns its result as a DataFrame.  Side outputs that a data team relies on
(quarantine, written tables, reject lists) are written under the session's
shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.functions import dates as D
from curvecast.operators import series as S
from curvecast.operators import weekly as W
from curvecast.plans.sql_common import CLEAN_DAILY_CTE, TOTAL_WEEKS_CTE
from curvecast.plans.workspace import CLEAN_SOURCES, ENRICHED_SOURCES, SourceTables
from curvecast.sources import presence
from curvecast.sources.presence import CLEAN_COLUMNS

KEYS = ["site_id", "zone_id"]


# ---------------------------------------------------------------- ingestion

def load_presence_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean daily rows: one latest export per zone and day, written with its quarantine."""
    t = SourceTables(spark, tables_dir)
    t.note_sources(CLEAN_SOURCES)
    t.write(t.quarantine, "presence_quarantine")
    clean = presence.clean_daily(t.raw("presence_days"))
    return t.publish(clean.select(*CLEAN_COLUMNS), "clean_daily", CLEAN_SOURCES)


CLEAN_DAILY_ROWS_SQL = "WITH " + CLEAN_DAILY_CTE + """
SELECT site_id, zone_id, date, total, d1, d2, d3, d4, public_holiday, bridge_day, holiday, weekday_name,
       temp, rain, strike_other, strike_national, strike_rail, strike_prof, bookings, exported_at, n_versions
FROM clean
"""


def weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed weather row per site and day from serial-dated readings."""
    return SourceTables(spark, tables_dir).weather


WEATHER_DAILY_SQL = """
SELECT site_id, CAST(DATE '1899-12-30' + CAST(date_serial AS INTEGER) AS DATE) AS date,
       max(CASE WHEN isnan(temp) THEN NULL ELSE temp END) AS temp,
       max(CASE WHEN isnan(rain) THEN NULL ELSE rain END) AS rain,
       count(*) AS n_rows
FROM weather_days
WHERE date_serial IS NOT NULL
GROUP BY 1, 2
"""


def strike_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of strike flags per country and day."""
    return SourceTables(spark, tables_dir).strikes


STRIKE_DAILY_SQL = """
WITH s AS (
    SELECT upper(trim(country_code)) AS country,
           CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) END AS date,
           strike_other, strike_national, strike_rail, strike_prof
    FROM strike_days
)
SELECT country, date, max(strike_other) AS strike_other, max(strike_national) AS strike_national,
       max(strike_rail) AS strike_rail, max(strike_prof) AS strike_prof
FROM s WHERE date IS NOT NULL GROUP BY 1, 2
"""


def bookings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One room-booking total per site and day."""
    return SourceTables(spark, tables_dir).bookings


BOOKINGS_DAILY_SQL = """
WITH d AS (
    SELECT DISTINCT site_id, start_date, total_reservations,
           CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS date
    FROM room_bookings
)
SELECT site_id, date, CAST(sum(total_reservations) AS BIGINT) AS total_reservations
FROM d WHERE date IS NOT NULL GROUP BY 1, 2
"""


def enrich_daily_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched daily table the models train on, written and read back."""
    t = SourceTables(spark, tables_dir)
    return t.publish(t.enriched_daily, "enriched_daily", ENRICHED_SOURCES)


ENRICHED_DAILY_SQL = "WITH " + CLEAN_DAILY_CTE + """,
w AS (""" + WEATHER_DAILY_SQL + """),
s AS (""" + STRIKE_DAILY_SQL + """),
b AS (""" + BOOKINGS_DAILY_SQL + """)
SELECT c.site_id, c.zone_id, c.date, c.total, c.d1, c.d2, c.d3, c.d4, c.public_holiday, c.bridge_day, c.holiday,
       w.temp, w.rain, s.strike_other, s.strike_national, s.strike_rail, s.strike_prof,
       b.total_reservations AS bookings
FROM clean c
JOIN sites st ON st.site_id = c.site_id
JOIN w ON w.site_id = c.site_id AND w.date = c.date
JOIN s ON s.country = upper(trim(st.country_code)) AND s.date = c.date
JOIN b ON b.site_id = c.site_id AND b.date = c.date
"""


def select_columns_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelling columns with the week as a sine, written as a ';' delimited export."""
    from curvecast.operators.columns import select_present, write_delimited
    t = SourceTables(spark, tables_dir)
    clean = t.clean_daily.withColumn("week_sin", D.week_sin("date"))
    wanted = ["site_id", "zone_id", "date", "total", "holiday", "weekday_name", "temp", "rain",
              "strike_other", "strike_national", "strike_prof", "bookings", "week_sin"]
    selected, missing = select_present(clean, wanted)
    write_delimited(selected, t.output_path("selected_columns_csv"), sep=";")
    t.write(missing, "selected_columns_missing")
    return selected


SELECT_COLUMNS_EXPORT_SQL = "WITH " + CLEAN_DAILY_CTE + """
SELECT site_id, zone_id, date, total, holiday, weekday_name, temp, rain, strike_other, strike_national,
       strike_prof, bookings, sin(2 * pi() * ((dayofyear(date) - 1) // 7 + 1) / 52) AS week_sin
FROM clean
"""


# ---------------------------------------------------------------- calendar

def week_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal week, label, ISO week key and cyclic encodings of every clean date."""
    dates = SourceTables(spark, tables_dir).clean_daily.select("date").distinct()
    return dates.select(
        "date", D.ordinal_week("date").alias("ordinal_week"), D.week_label("date").alias("week_label"),
        D.iso_year("date").alias("iso_year"), D.iso_week("date").alias("iso_week"),
        D.iso_week_key("date").alias("iso_key"),
        D.cyclic_sin(D.ordinal_week("date")).alias("week_sin"),
        D.cyclic_cos(D.ordinal_week("date")).alias("week_cos"))


WEEK_KEYS_SQL = "WITH " + CLEAN_DAILY_CTE + """,
d AS (SELECT DISTINCT date FROM clean)
SELECT date,
       CAST((dayofyear(date) - 1) // 7 + 1 AS INTEGER) AS ordinal_week,
       CAST(year(date) AS VARCHAR) || ' Sem ' || CAST((dayofyear(date) - 1) // 7 + 1 AS VARCHAR) AS week_label,
       CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS iso_week,
       CAST(isoyear(date) AS VARCHAR) || '-' || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS iso_key,
       sin(2 * pi() * ((dayofyear(date) - 1) // 7 + 1) / 52) AS week_sin,
       cos(2 * pi() * ((dayofyear(date) - 1) // 7 + 1) / 52) AS week_cos
FROM d
"""


def calendar_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each clean row's stored weekday name, week number and week label against its date."""
    clean = SourceTables(spark, tables_dir).clean_daily_with_calendar
    expected = D.weekday_name_fr("date")
    stored = F.col("weekday_name")
    name_ok = F.when(stored.isNotNull() & expected.isNotNull(), stored == expected)
    week_ok = F.when(F.col("week").isNotNull() & F.col("year").isNotNull(),
                     (F.col("week") == D.ordinal_week("date")) & (F.col("year") == F.year("date")))
    label_ok = F.when(F.col("week_label").isNotNull(), F.col("week_label") == D.week_label("date"))
    return clean.select(*KEYS, "date", D.weekday_number("date").alias("weekday_number"),
                        expected.alias("expected_name"), name_ok.alias("name_ok"),
                        week_ok.alias("week_ok"), label_ok.alias("label_ok"))


CALENDAR_VALIDATION_SQL = "WITH " + CLEAN_DAILY_CTE + """,
e AS (
    SELECT *, CAST(isodow(date) - 1 AS INTEGER) AS weekday_number,
           CASE isodow(date) WHEN 1 THEN 'lundi' WHEN 2 THEN 'mardi' WHEN 3 THEN 'mercredi'
                             WHEN 4 THEN 'jeudi' WHEN 5 THEN 'vendredi' END AS expected_name
    FROM clean
)
SELECT site_id, zone_id, date, weekday_number, expected_name,
       CASE WHEN weekday_name IS NULL OR expected_name IS NULL THEN NULL
            ELSE weekday_name = expected_name END AS name_ok,
       CASE WHEN week IS NULL OR year IS NULL THEN NULL
            ELSE week = (dayofyear(date) - 1) // 7 + 1 AND year = year(date) END AS week_ok,
       CASE WHEN week_label IS NULL THEN NULL
            ELSE week_label = CAST(year(date) AS VARCHAR) || ' Sem ' || CAST((dayofyear(date) - 1) // 7 + 1 AS VARCHAR)
       END AS label_ok
FROM e
"""


# ---------------------------------------------------------------- filters

def working_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday-Friday clean rows, with the weekend rows removed per site written aside."""
    t = SourceTables(spark, tables_dir)
    t.write(W.weekend_rows_per_site(t.clean_daily), "weekend_rows_per_site")
    return W.working_days(t.clean_daily).select(*KEYS, "date", "total", "bookings")


WORKING_DAYS_SQL = "WITH " + CLEAN_DAILY_CTE + """
SELECT site_id, zone_id, date, total, bookings FROM clean_wd
"""


def days_above_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working days whose total is strictly above 100."""
    clean = SourceTables(spark, tables_dir).clean_daily
    return W.days_above_floor(W.working_days(clean), "total", 100).select(*KEYS, "date", "total")


DAYS_ABOVE_FLOOR_SQL = "WITH " + CLEAN_DAILY_CTE + """
SELECT site_id, zone_id, date, total FROM clean_wd WHERE total > 100
"""


# ---------------------------------------------------------------- positions, lags and splits

def _indexed(t: SourceTables) -> DataFrame:
    return S.time_index(W.working_days(t.clean_daily))


def series_time_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each clean working day within its series."""
    return _indexed(SourceTables(spark, tables_dir)).select(*KEYS, "date", "idx", "n_days")


SERIES_TIME_INDEX_SQL = "WITH " + CLEAN_DAILY_CTE + """
SELECT site_id, zone_id, date,
       CAST(row_number() OVER (PARTITION BY site_id, zone_id ORDER BY date) - 1 AS INTEGER) AS idx,
       CAST(count(*) OVER (PARTITION BY site_id, zone_id) AS INTEGER) AS n_days
FROM clean_wd
"""


def series_head_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first and last five working days of each series."""
    ix = _indexed(SourceTables(spark, tables_dir))
    return S.head_tail(ix, 5).select(*KEYS, "part", "date", "idx", "total", "bookings")


SERIES_HEAD_TAIL_SQL = "WITH " + CLEAN_DAILY_CTE + """,
ix AS (
    SELECT site_id, zone_id, date, total, bookings,
           CAST(row_number() OVER (PARTITION BY site_id, zone_id ORDER BY date) - 1 AS INTEGER) AS idx,
           count(*) OVER (PARTITION BY site_id, zone_id) AS n_days
    FROM clean_wd
)
SELECT site_id, zone_id, 'head' AS part, date, idx, total, bookings FROM ix WHERE idx < 5
UNION ALL
SELECT site_id, zone_id, 'tail' AS part, date, idx, total, bookings FROM ix WHERE idx >= n_days - 5
"""


def daily_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven previous retained days' totals on every working-day row."""
    ix = _indexed(SourceTables(spark, tables_dir))
    return S.add_lags(ix, "total", 7).select(*KEYS, "date", "total", *[f"total_lag{k}" for k in range(1, 8)])


DAILY_LAGS_SQL = "WITH " + CLEAN_DAILY_CTE + """
SELECT site_id, zone_id, date, total,
""" + ",\n".join(
    f"       lag(total, {k}) OVER (PARTITION BY site_id, zone_id ORDER BY date) AS total_lag{k}"
    for k in range(1, 8)) + """
FROM clean_wd
"""


def split_by_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last fifth of each series' working days as test, the rest as training."""
    ix = _indexed(SourceTables(spark, tables_dir))
    return S.split_by_ratio(ix, 0.2).select(*KEYS, "date", "split")


SPLIT_BY_RATIO_SQL = "WITH " + CLEAN_DAILY_CTE + """,
ix AS (
    SELECT site_id, zone_id, date,
           row_number() OVER (PARTITION BY site_id, zone_id ORDER BY date) - 1 AS idx,
           count(*) OVER (PARTITION BY site_id, zone_id) AS n_days
    FROM clean_wd
)
SELECT site_id, zone_id, date,
       CASE WHEN idx >= n_days - greatest(1, ceil(n_days * 0.2)) THEN 'test' ELSE 'train' END AS split
FROM ix
"""


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full mini-batches of sixteen training days per series, in time order."""
    ix = S.split_by_ratio(_indexed(SourceTables(spark, tables_dir)), 0.2)
    train = ix.filter(F.col("split") == "train")
    return S.assign_batches(train, 16).select(*KEYS, "date", "batch")


ASSIGN_BATCHES_SQL = "WITH " + CLEAN_DAILY_CTE + """,
ix AS (
    SELECT site_id, zone_id, date,
           row_number() OVER (PARTITION BY site_id, zone_id ORDER BY date) - 1 AS idx,
           count(*) OVER (PARTITION BY site_id, zone_id) AS n_days
    FROM clean_wd
),
tr AS (
    SELECT site_id, zone_id, date,
           row_number() OVER (PARTITION BY site_id, zone_id ORDER BY date) - 1 AS pos,
           count(*) OVER (PARTITION BY site_id, zone_id) AS n
    FROM ix WHERE idx < n_days - greatest(1, ceil(n_days * 0.2))
)
SELECT site_id, zone_id, date, CAST(pos // 16 AS INTEGER) AS batch
FROM tr WHERE pos // 16 < n // 16
"""


def usable_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which series have enough history for the daily and the weekly models; rejects are written aside."""
    from curvecast.operators.history import usable_series as decide
    t = SourceTables(spark, tables_dir)
    out = decide(t.clean_daily)
    t.write(out.filter(~F.col("daily_ok") & ~F.col("weekly_ok")), "rejected_series")
    return out


USABLE_SERIES_SQL = "WITH " + TOTAL_WEEKS_CTE + """,
s AS (SELECT DISTINCT site_id, zone_id FROM clean),
nd AS (SELECT site_id, zone_id, count(*) AS n_days FROM clean_wd WHERE total IS NOT NULL GROUP BY 1, 2),
nw AS (SELECT site_id, zone_id, count(*) AS n_weeks FROM total_weeks GROUP BY 1, 2)
SELECT s.site_id, s.zone_id, coalesce(nd.n_days, 0) AS n_days, coalesce(nw.n_weeks, 0) AS n_weeks,
       coalesce(nd.n_days, 0) - 7 >= 30 AS daily_ok, coalesce(nw.n_weeks, 0) - 3 >= 13 AS weekly_ok
FROM s LEFT JOIN nd USING (site_id, zone_id) LEFT JOIN nw USING (site_id, zone_id)
"""


def standardize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series z-scores of total, temperature, rain and bookings; the statistics are written aside."""
    from curvecast.operators.scaling import fit_standardizer, standardize
    t = SourceTables(spark, tables_dir)
    cols = ["total", "temp", "rain", "bookings"]
    wd = t.persist(W.working_days(t.clean_columns(*cols)), "standardize_days")
    stats = t.persist(fit_standardizer(wd, cols, KEYS), "standardize_stats")
    return standardize(wd, stats, cols, KEYS).select(*KEYS, "date", *[f"z_{c}" for c in cols])


STANDARDIZE_COLUMNS_SQL = "WITH " + CLEAN_DAILY_CTE + """,
st AS (
    SELECT site_id, zone_id,
           avg(total) AS m_total, coalesce(nullif(stddev_pop(total), 0), 1) AS s_total,
           avg(temp) AS m_temp, coalesce(nullif(stddev_pop(temp), 0), 1) AS s_temp,
           avg(rain) AS m_rain, coalesce(nullif(stddev_pop(rain), 0), 1) AS s_rain,
           avg(bookings) AS m_bookings, coalesce(nullif(stddev_pop(bookings), 0), 1) AS s_bookings
    FROM clean_wd GROUP BY 1, 2
)
SELECT c.site_id, c.zone_id, c.date,
       (c.total - m_total) / s_total AS z_total, (c.temp - m_temp) / s_temp AS z_temp,
       (c.rain - m_rain) / s_rain AS z_rain, (c.bookings - m_bookings) / s_bookings AS z_bookings
FROM clean_wd c JOIN st USING (site_id, zone_id)
"""


def lag_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of the seven previous days' covariate vectors with the day's total as label, written."""
    from curvecast.operators.features import DAILY_FEATURES, daily_feature_rows
    t = SourceTables(spark, tables_dir)
    rows = daily_feature_rows(t.enriched_daily)
    seq = S.sequences(rows, DAILY_FEATURES, "total", 7).select(*KEYS, "date", "x", "y")
    return t.persist(seq, "lag_sequences")

