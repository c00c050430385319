"""Independent SQL statements of what the queries return, for checking them.

Each constant is a complete DuckDB query over the raw tables registered as
views under their own names (``airport_catalog``, ``station_catalog``,
``weather_daily``, ``flights``). They recompute every result from scratch,
with all-pairs matching and window functions where the Spark jobs use
pruned or distributed plans, so agreement is meaningful. Intermediate steps
are materialized, which keeps the multi-way joins small.
"""

from __future__ import annotations

_QUOTED = "CASE WHEN {f} LIKE '\"%\"' AND length({f}) >= 2 THEN replace({f}[2:length({f}) - 1], '\"\"', '\"') ELSE {f} END"
_NUMBER = ("CASE WHEN regexp_full_match({t}, '\\s*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?\\s*') "
           "AND isfinite(TRY_CAST(trim({t}) AS DOUBLE)) THEN TRY_CAST(trim({t}) AS DOUBLE) END")

_CATALOG_CTES = f"""
airport_lines AS MATERIALIZED (
    SELECT line_no, line,
           regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1) AS f
    FROM airport_catalog
    WHERE line_no > 2 AND regexp_replace(line, '\\s+', '', 'g') <> ''
),
airport_parsed AS MATERIALIZED (
    SELECT line_no, line, len(f) AS n_fields,
           {_QUOTED.format(f='f[14]')} AS airport,
           {_NUMBER.format(t=_QUOTED.format(f='f[5]'))} AS a_lat,
           {_NUMBER.format(t=_QUOTED.format(f='f[6]'))} AS a_lon
    FROM airport_lines
),
airport_checked AS MATERIALIZED (
    SELECT *, CASE WHEN n_fields < 14 THEN 'short'
                   WHEN coalesce(airport, '') = '' THEN 'no_code'
                   WHEN a_lat IS NULL OR a_lon IS NULL THEN 'bad_coordinates' END AS reason
    FROM airport_parsed
),
airports AS MATERIALIZED (
    SELECT line_no, airport, a_lat, a_lon FROM airport_checked WHERE reason IS NULL
),
station_lines AS MATERIALIZED (
    SELECT line_no, line,
           length(line) - length(replace(line, ' ', '')) AS spaces,
           regexp_replace(split_part(line, ' ', 1) || split_part(line, ' ', 2), '\\s+', '', 'g') AS station,
           regexp_extract_all(line, '\\s([-+][0-9]+\\.[0-9]+)', 1) AS d
    FROM station_catalog
    WHERE line_no > 22 AND regexp_replace(line, '\\s+', '', 'g') <> ''
),
station_checked AS MATERIALIZED (
    SELECT *, CASE WHEN spaces < 2 THEN 'short'
                   WHEN len(d) < 2 THEN 'no_coordinates' END AS reason
    FROM station_lines
),
stations AS MATERIALIZED (
    SELECT line_no AS station_ord, station, CAST(d[1] AS DOUBLE) AS s_lat, CAST(d[2] AS DOUBLE) AS s_lon
    FROM station_checked WHERE reason IS NULL
),
pair_a AS MATERIALIZED (
    SELECT a.line_no, a.airport, a.a_lat, a.a_lon, s.station, s.station_ord, s.s_lat, s.s_lon,
           pow(sin(radians(s.s_lat - a.a_lat) / 2), 2)
             + cos(radians(a.a_lat)) * cos(radians(s.s_lat)) * pow(sin(radians(s.s_lon - a.a_lon) / 2), 2) AS h
    FROM airports a CROSS JOIN stations s
),
matches AS MATERIALIZED (
    SELECT line_no, airport, a_lat, a_lon, station, station_ord, s_lat, s_lon, station_dist
    FROM (SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY station_dist, station_ord) AS rn
          FROM (SELECT *, 6371.0 * 2 * atan2(sqrt(least(h, 1.0)), sqrt(1 - least(h, 1.0))) AS station_dist
                FROM pair_a))
    WHERE rn = 1
)"""

_MEASURES = ["TEMP", "DEWP", "SLP", "STP", "VISIB", "WDSP", "MXSPD", "GUST", "MAX", "MIN", "PRCP", "SNDP"]
_CAUSES = ["CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]


def _clean(col: str, measure: str) -> str:
    return col if measure == "TEMP" else f"CASE WHEN {col} = 999.9 THEN 0.0 ELSE {col} END"


def _cause(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 0.0 ELSE {col} END"


_ENRICH_CTES = _CATALOG_CTES + f""",
uncancelled AS MATERIALIZED (
    SELECT * FROM flights WHERE CANCELLED = 0.0
),
with_stations AS MATERIALIZED (
    SELECT f.*, o.station AS ORIGIN_STATION, o.station_dist AS ORIGIN_STATION_DIST,
           d.station AS DEST_STATION, d.station_dist AS DEST_STATION_DIST
    FROM uncancelled f
    JOIN matches o ON o.airport = f.ORIGIN
    JOIN matches d ON d.airport = f.DEST
),
with_origin_weather AS MATERIALIZED (
    SELECT f.*, {", ".join(f"w.{m} AS ORIGIN_{m}" for m in _MEASURES)}
    FROM with_stations f JOIN weather_daily w ON w.STATION = f.ORIGIN_STATION AND w.DATE = f.FL_DATE
),
with_both_weather AS MATERIALIZED (
    SELECT f.*, {", ".join(f"w.{m} AS DEST_{m}" for m in _MEASURES)}
    FROM with_origin_weather f JOIN weather_daily w ON w.STATION = f.DEST_STATION AND w.DATE = f.FL_DATE
),
enriched AS MATERIALIZED (
    SELECT DEST_STATION, DEST_STATION_DIST, ORIGIN_STATION, ORIGIN_STATION_DIST, ORIGIN, DEST,
           DEP_DELAY, ARR_DELAY,
           {", ".join(f"{_cause(c)} AS {c}" for c in _CAUSES)},
           {", ".join(f"{_clean('ORIGIN_' + m, m)} AS ORIGIN_{m}" for m in _MEASURES)},
           FL_DATE AS DATE,
           {", ".join(f"{_clean('DEST_' + m, m)} AS DEST_{m}" for m in _MEASURES)}
    FROM with_both_weather
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


PARSED_AIRPORTS_SQL = _with(_CATALOG_CTES, "SELECT line_no, airport, a_lat, a_lon FROM airports")
PARSED_STATIONS_SQL = _with(_CATALOG_CTES, "SELECT station_ord, station, s_lat, s_lon FROM stations")
NEAREST_STATION_SQL = _with(_CATALOG_CTES, "SELECT * FROM matches")
LOOKUP_ROWS_SQL = _with(_CATALOG_CTES,
                        "SELECT airport, a_lat, a_lon, station, s_lat, s_lon, station_dist FROM matches")
MATCH_COUNTS_SQL = _with(_CATALOG_CTES, """
SELECT 'stations' AS what, count(*)::BIGINT AS n FROM stations
UNION ALL SELECT 'airports', count(*)::BIGINT FROM airport_checked
    WHERE n_fields >= 14 AND coalesce(airport, '') <> ''
UNION ALL SELECT 'matches', count(*)::BIGINT FROM matches""")
USED_STATIONS_SQL = _with(_CATALOG_CTES, "SELECT DISTINCT station FROM matches")
FAR_AIRPORTS_SQL = _with(_CATALOG_CTES, """
SELECT line_no, airport, station, station_dist FROM matches WHERE station_dist > 25.0""")
REJECTED_LINES_SQL = _with(_CATALOG_CTES, """
SELECT 'airport' AS catalog, line_no, reason, line FROM airport_checked WHERE reason IS NOT NULL
UNION ALL
SELECT 'station', line_no, reason, line FROM station_checked WHERE reason IS NOT NULL""")
PAIR_DISTANCES_SQL = _with(_CATALOG_CTES, """
, first_pos AS (
    SELECT airport, arg_min(a_lat, line_no) AS a_lat, arg_min(a_lon, line_no) AS a_lon
    FROM airports GROUP BY airport
),
pairs AS (
    SELECT ORIGIN, DEST, max(DISTANCE) AS reported_miles, count(*)::BIGINT AS flights
    FROM flights GROUP BY ORIGIN, DEST
)
SELECT p.ORIGIN, p.DEST,
       6371.0 * 2 * atan2(sqrt(least(h, 1.0)), sqrt(1 - least(h, 1.0))) AS km,
       p.reported_miles, p.flights
FROM (SELECT p.*, pow(sin(radians(d.a_lat - o.a_lat) / 2), 2)
                  + cos(radians(o.a_lat)) * cos(radians(d.a_lat)) * pow(sin(radians(d.a_lon - o.a_lon) / 2), 2) AS h
      FROM pairs p JOIN first_pos o ON o.airport = p.ORIGIN JOIN first_pos d ON d.airport = p.DEST) p""")

UNCANCELLED_SQL = """
SELECT FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CANCELLED, DIVERTED, source_file
FROM flights WHERE CANCELLED = 0.0
"""
PRUNED_FLIGHTS_SQL = f"""
SELECT FL_DATE, ORIGIN, DEST, DEP_DELAY, ARR_DELAY, {", ".join(_CAUSES)} FROM flights
"""
CLEANED_CAUSES_SQL = f"""
SELECT FL_DATE, ORIGIN, DEST, DEP_DELAY, ARR_DELAY, {", ".join(f"{_cause(c)} AS {c}" for c in _CAUSES)}
FROM flights
"""
PRUNED_WEATHER_SQL = f"SELECT STATION, DATE, {', '.join(_MEASURES)} FROM weather_daily"
WEATHER_WITHOUT_SENTINEL_SQL = (
    f"SELECT STATION, DATE, {', '.join(_clean(m, m) + ' AS ' + m for m in _MEASURES)} FROM weather_daily")

FLIGHTS_WITH_STATIONS_SQL = _with(_ENRICH_CTES, """
SELECT FL_DATE, ORIGIN, DEST, ORIGIN_STATION, ORIGIN_STATION_DIST, DEST_STATION, DEST_STATION_DIST
FROM with_stations""")
FLIGHTS_WITH_ORIGIN_WEATHER_SQL = _with(_ENRICH_CTES, f"""
SELECT FL_DATE, ORIGIN, DEST, ORIGIN_STATION, DEST_STATION, {", ".join("ORIGIN_" + m for m in _MEASURES)}
FROM with_origin_weather""")
ENRICHED_SQL = _with(_ENRICH_CTES, "SELECT * FROM enriched")
LOSS_REPORT_SQL = _with(_ENRICH_CTES, """
SELECT 'flights' AS step, count(*)::BIGINT AS rows FROM flights
UNION ALL SELECT 'uncancelled', count(*)::BIGINT FROM uncancelled
UNION ALL SELECT 'with_stations', count(*)::BIGINT FROM with_stations
UNION ALL SELECT 'with_origin_weather', count(*)::BIGINT FROM with_origin_weather
UNION ALL SELECT 'enriched', count(*)::BIGINT FROM enriched
UNION ALL SELECT 'label_nonzero', count(*)::BIGINT FROM enriched WHERE WEATHER_DELAY > 0""")
_SET_ASIDE = """
SELECT FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, source_file,
       CASE WHEN NOT EXISTS (SELECT 1 FROM matches m WHERE m.airport = u.ORIGIN) THEN 'unknown_origin'
            WHEN NOT EXISTS (SELECT 1 FROM matches m WHERE m.airport = u.DEST) THEN 'unknown_dest'
            WHEN NOT EXISTS (SELECT 1 FROM matches m JOIN weather_daily w ON w.STATION = m.station
                             WHERE m.airport = u.ORIGIN AND w.DATE = u.FL_DATE) THEN 'no_origin_weather'
            ELSE 'no_dest_weather' END AS reason
FROM uncancelled u
WHERE NOT (EXISTS (SELECT 1 FROM matches m JOIN weather_daily w ON w.STATION = m.station
                   WHERE m.airport = u.ORIGIN AND w.DATE = u.FL_DATE)
           AND EXISTS (SELECT 1 FROM matches m JOIN weather_daily w ON w.STATION = m.station
                       WHERE m.airport = u.DEST AND w.DATE = u.FL_DATE))"""
QUARANTINE_SQL = _with(_ENRICH_CTES, _SET_ASIDE)
REPAIRED_SQL = _with(_ENRICH_CTES, f""",
set_aside AS MATERIALIZED (
    SELECT * FROM ({_SET_ASIDE}) WHERE reason IN ('no_origin_weather', 'no_dest_weather')
),
airport_days AS MATERIALIZED (
    SELECT ORIGIN AS airport, FL_DATE FROM set_aside UNION SELECT DEST, FL_DATE FROM set_aside
),
nearest_reporting AS MATERIALIZED (
    SELECT * FROM (
        SELECT airport, FL_DATE, station, km,
               row_number() OVER (PARTITION BY airport, FL_DATE ORDER BY km, station_ord) AS rn
        FROM (SELECT d.airport, d.FL_DATE, p.station, p.station_ord,
                     6371.0 * 2 * atan2(sqrt(least(h, 1.0)), sqrt(1 - least(h, 1.0))) AS km
              FROM airport_days d JOIN pair_a p ON p.airport = d.airport
              JOIN (SELECT DISTINCT STATION, DATE FROM weather_daily) w ON w.STATION = p.station AND w.DATE = d.FL_DATE))
    WHERE rn = 1
)
SELECT s.FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, source_file,
       o.station AS ORIGIN_STATION, o.km AS ORIGIN_STATION_DIST, d.station AS DEST_STATION, d.km AS DEST_STATION_DIST
FROM set_aside s
LEFT JOIN nearest_reporting o ON o.airport = s.ORIGIN AND o.FL_DATE = s.FL_DATE
LEFT JOIN nearest_reporting d ON d.airport = s.DEST AND d.FL_DATE = s.FL_DATE""")

_DELIVERED = "coalesce(TRY_CAST(regexp_extract(source_file, '(^|/)([0-9]{{4}})/', 2) AS INT), year({date})::INT)"
REFRESH_SQL = _with(_CATALOG_CTES, f""",
fl AS MATERIALIZED (SELECT *, {_DELIVERED.format(date="FL_DATE")} AS delivery FROM flights),
wx AS MATERIALIZED (SELECT STATION, DATE, {_DELIVERED.format(date="DATE")} AS delivery FROM weather_daily),
rows_added AS MATERIALIZED (
    SELECT f.delivery AS flown, greatest(f.delivery, a.delivery, b.delivery) AS delivery
    FROM fl f JOIN matches o ON o.airport = f.ORIGIN JOIN matches d ON d.airport = f.DEST
    JOIN wx a ON a.STATION = o.station AND a.DATE = f.FL_DATE
    JOIN wx b ON b.STATION = d.station AND b.DATE = f.FL_DATE
    WHERE f.CANCELLED = 0.0
),
years AS (SELECT delivery FROM fl UNION SELECT delivery FROM wx)
SELECT delivery AS year, (SELECT count(*) FROM fl WHERE fl.delivery = y.delivery) AS delivered_flights,
       (SELECT count(*) FROM rows_added r WHERE r.delivery = y.delivery) AS added_rows,
       (SELECT count(*) FROM rows_added r WHERE r.delivery = y.delivery AND r.flown < r.delivery) AS completed_rows,
       (SELECT count(*) FROM rows_added r WHERE r.delivery <= y.delivery) AS total_rows
FROM years y WHERE delivery IS NOT NULL""")

TRAINING_BOTH_SQL = _with(_ENRICH_CTES, f"""
SELECT WEATHER_DELAY, {", ".join("ORIGIN_" + m for m in _MEASURES)}, {", ".join("DEST_" + m for m in _MEASURES)}
FROM enriched""")
TRAINING_ORIGIN_SQL = _with(_ENRICH_CTES, f"""
SELECT WEATHER_DELAY, {", ".join("ORIGIN_" + m for m in _MEASURES)} FROM enriched""")
TRAINING_DEST_SQL = _with(_ENRICH_CTES, f"""
SELECT WEATHER_DELAY, {", ".join("DEST_" + m for m in _MEASURES)} FROM enriched""")

LABEL_STATS_SQL = _with(_ENRICH_CTES, """
SELECT count(*)::BIGINT AS n, avg(WEATHER_DELAY) AS mean, stddev_samp(WEATHER_DELAY) AS stddev,
       min(WEATHER_DELAY) AS min, max(WEATHER_DELAY) AS max
FROM enriched""")
BY_ORIGIN_SQL = _with(_ENRICH_CTES, """
SELECT ORIGIN, count(*)::BIGINT AS flights, count(*) FILTER (WHERE WEATHER_DELAY > 0)::BIGINT AS delayed,
       sum(WEATHER_DELAY) AS total_minutes, sum(WEATHER_DELAY) / count(*) AS mean_minutes
FROM enriched GROUP BY ORIGIN""")
BY_MONTH_SQL = _with(_ENRICH_CTES, """
SELECT date_trunc('month', DATE)::DATE AS month, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE WEATHER_DELAY > 0)::BIGINT AS delayed,
       sum(WEATHER_DELAY) AS total_minutes, sum(WEATHER_DELAY) / count(*) AS mean_minutes
FROM enriched GROUP BY 1""")
BY_CARRIER_SQL = f"""
WITH c AS (
    SELECT OP_CARRIER, {", ".join(f"{_cause(c)} AS {c}" for c in _CAUSES)}
    FROM flights WHERE CANCELLED = 0.0
)
SELECT OP_CARRIER, count(*)::BIGINT AS flights, count(*) FILTER (WHERE WEATHER_DELAY > 0)::BIGINT AS delayed,
       sum(WEATHER_DELAY) AS total_minutes,
       CASE WHEN sum({" + ".join(_CAUSES)}) = 0 THEN NULL
            ELSE sum(WEATHER_DELAY) / sum({" + ".join(_CAUSES)}) END AS share_weather
FROM c GROUP BY OP_CARRIER
"""
CAUSE_TOTALS_SQL = f"""
WITH c AS (
    SELECT ORIGIN, {", ".join(f"{_cause(c)} AS {c}" for c in _CAUSES)}
    FROM flights WHERE CANCELLED = 0.0
)
SELECT ORIGIN, count(*)::BIGINT AS flights, sum(CARRIER_DELAY) AS carrier, sum(WEATHER_DELAY) AS weather,
       sum(NAS_DELAY) AS nas, sum(SECURITY_DELAY) AS security, sum(LATE_AIRCRAFT_DELAY) AS late_aircraft
FROM c GROUP BY ORIGIN
"""
ROUTE_DELAY_SQL = _with(_ENRICH_CTES, """
SELECT ORIGIN, DEST, count(*)::BIGINT AS flights, avg(WEATHER_DELAY) AS mean_minutes,
       max(WEATHER_DELAY) AS max_minutes, count(DISTINCT ORIGIN_STATION)::BIGINT AS origin_stations,
       count(DISTINCT DEST_STATION)::BIGINT AS dest_stations
FROM enriched GROUP BY ORIGIN, DEST""")
AIRPORT_DAILY_SQL = _with(_ENRICH_CTES, """
SELECT ORIGIN, DATE, count(*)::BIGINT AS flights, sum(WEATHER_DELAY) AS total_minutes,
       max(WEATHER_DELAY) AS max_minutes
FROM enriched GROUP BY ORIGIN, DATE""")
PRECIPITATION_SQL = _with(_ENRICH_CTES, """
SELECT bucket, count(*)::BIGINT AS flights, count(*) FILTER (WHERE WEATHER_DELAY > 0)::BIGINT AS delayed,
       avg(WEATHER_DELAY) AS mean_minutes
FROM (SELECT WEATHER_DELAY,
             CASE WHEN ORIGIN_PRCP IS NULL OR ORIGIN_PRCP = 99.99 THEN 'missing'
                  WHEN ORIGIN_PRCP = 0 THEN 'none'
                  WHEN ORIGIN_PRCP < 0.1 THEN 'light'
                  WHEN ORIGIN_PRCP < 0.5 THEN 'moderate'
                  ELSE 'heavy' END AS bucket
      FROM enriched)
GROUP BY bucket""")
STORM_LIFT_SQL = _with(_ENRICH_CTES, """
SELECT flag, count(*)::BIGINT AS flights, count(*) FILTER (WHERE WEATHER_DELAY > 0)::BIGINT AS delayed,
       avg(WEATHER_DELAY) AS mean_minutes
FROM (SELECT CASE WHEN f.WEATHER_DELAY IS NULL OR isnan(f.WEATHER_DELAY) THEN 0.0 ELSE f.WEATHER_DELAY END AS WEATHER_DELAY,
             CASE WHEN substr(w.FRSHTT, 5, 1) = '1' THEN 'thunder'
                  WHEN substr(w.FRSHTT, 3, 1) = '1' THEN 'snow' ELSE 'none' END AS flag
      FROM with_stations f JOIN weather_daily w ON w.STATION = f.ORIGIN_STATION AND w.DATE = f.FL_DATE
      JOIN weather_daily d ON d.STATION = f.DEST_STATION AND d.DATE = f.FL_DATE)
GROUP BY flag""")

_FLIGHT_COLUMNS = [
    "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY",
    "TAXI_OUT", "WHEELS_OFF", "WHEELS_ON", "TAXI_IN", "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY", "CANCELLED",
    "CANCELLATION_CODE", "DIVERTED", "CRS_ELAPSED_TIME", "ACTUAL_ELAPSED_TIME", "AIR_TIME", "DISTANCE",
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY", "unnamed_27",
    "source_file",
]
DUPLICATE_FLIGHTS_SQL = f"""
SELECT FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, source_file, count(*)::BIGINT AS copies
FROM flights
GROUP BY {", ".join(_FLIGHT_COLUMNS)}
HAVING count(*) > 1
"""
DUPLICATE_STATION_DAYS_SQL = f"""
SELECT STATION, DATE, count(*)::BIGINT AS rows, count(DISTINCT source_file)::BIGINT AS files,
       count(DISTINCT ({", ".join(_MEASURES)})) = 1 AS identical
FROM weather_daily GROUP BY STATION, DATE HAVING count(*) > 1
"""
LATE_FLIGHTS_SQL = """
SELECT FL_DATE, ORIGIN, DEST, source_file, months_late FROM (
    SELECT *, (CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '([0-9]{4})-([0-9]{2})', 1) AS INT) * 12
               + CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '([0-9]{4})-([0-9]{2})', 2) AS INT))
              - (year(FL_DATE) * 12 + month(FL_DATE)) AS months_late
    FROM flights
    WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '[0-9]{4}-[0-9]{2}'))
WHERE months_late >= 1
"""
LATE_WEATHER_SQL = """
SELECT STATION, DATE, source_file, file_year FROM (
    SELECT *, CAST(regexp_extract(source_file, '(^|/)([0-9]{4})(/|$)', 2) AS INT) AS file_year
    FROM weather_daily WHERE regexp_matches(source_file, '(^|/)[0-9]{4}(/|$)'))
WHERE file_year <> year(DATE)
"""
SENTINEL_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{m}' AS measure, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {m} IS NULL OR isnan({m}))::BIGINT AS nulls,
       count(*) FILTER (WHERE {m} = 999.9)::BIGINT AS v999_9,
       count(*) FILTER (WHERE {m} = 9999.9)::BIGINT AS v9999_9,
       count(*) FILTER (WHERE {m} = 99.99)::BIGINT AS v99_99
FROM weather_daily""" for m in _MEASURES)
STATION_COVERAGE_SQL = _with(_CATALOG_CTES, """
SELECT u.station, u.airports,
       (SELECT count(DISTINCT DATE) FROM weather_daily w WHERE w.STATION = u.station
          AND w.DATE BETWEEN DATE '2017-01-01' AND DATE '2019-12-31')::BIGINT AS days,
       (SELECT count(*) FROM weather_daily w WHERE w.STATION = u.station)::BIGINT AS rows,
       (SELECT min(DATE) FROM weather_daily w WHERE w.STATION = u.station) AS first_day,
       (SELECT max(DATE) FROM weather_daily w WHERE w.STATION = u.station) AS last_day
FROM (SELECT station, count(*)::BIGINT AS airports FROM matches GROUP BY station) u""")
WEATHER_FOR_USED_STATIONS_SQL = _with(_CATALOG_CTES, """
SELECT STATION, DATE, source_file FROM weather_daily
WHERE STATION IN (SELECT station FROM matches)""")
WEATHER_FILES_FOR_USED_STATIONS_SQL = _with(_CATALOG_CTES, """
SELECT STATION, DATE, source_file, stem FROM (
    SELECT *, split_part(regexp_extract(source_file, '[^/]*$'), '.', 1) AS stem,
           regexp_extract(source_file, '[^/]*$') AS file_name
    FROM weather_daily)
WHERE file_name LIKE '%.%' AND stem IN (SELECT station FROM matches)""")
EXTRACTED_WEATHER_SQL = _with(_CATALOG_CTES, """
SELECT * EXCLUDE (stem, file_name) FROM (
    SELECT *, split_part(regexp_extract(source_file, '[^/]*$'), '.', 1) AS stem,
           regexp_extract(source_file, '[^/]*$') AS file_name
    FROM weather_daily)
WHERE file_name LIKE '%.%' AND stem IN (SELECT station FROM matches)""")
COMPACTED_WEATHER_SQL = "SELECT STATION, DATE, source_file FROM weather_daily"
STATION_DISTANCE_SQL = _with(_ENRICH_CTES, """
SELECT band, count(*)::BIGINT AS flights, count(*) FILTER (WHERE WEATHER_DELAY > 0)::BIGINT AS delayed,
       avg(WEATHER_DELAY) AS mean_minutes,
       avg(CASE WHEN ORIGIN_PRCP <> 99.99 THEN ORIGIN_PRCP END) AS mean_origin_prcp,
       min(ORIGIN_STATION_DIST) AS min_km, max(ORIGIN_STATION_DIST) AS max_km
FROM (SELECT *, CASE WHEN ORIGIN_STATION_DIST < 10 THEN 'under 10 km'
                     WHEN ORIGIN_STATION_DIST < 25 THEN '10-25 km'
                     WHEN ORIGIN_STATION_DIST < 100 THEN '25-100 km'
                     WHEN ORIGIN_STATION_DIST < 500 THEN '100-500 km'
                     ELSE '500 km or more' END AS band
      FROM enriched)
GROUP BY band""")
ROUTE_MONTH_SQL = _with(_ENRICH_CTES, """
SELECT ORIGIN, DEST, date_trunc('month', DATE)::DATE AS month, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE WEATHER_DELAY > 0)::BIGINT AS delayed,
       sum(WEATHER_DELAY) AS total_minutes, max(WEATHER_DELAY) AS max_minutes
FROM enriched GROUP BY ORIGIN, DEST, 3""")

# Movements at either end of a flight that weather cancelled or delayed.
DISRUPTION_SQL = """
WITH movements AS (
    SELECT ORIGIN AS airport, 1 AS leaves, * FROM flights
    UNION ALL SELECT DEST, 0, * FROM flights
), marked AS (
    SELECT airport, leaves, CANCELLED = 1 AND CANCELLATION_CODE = 'B' AS cancelled,
           CASE WHEN CANCELLED = 0 AND WEATHER_DELAY > 0 AND NOT isnan(WEATHER_DELAY) THEN WEATHER_DELAY END AS minutes
    FROM movements
)
SELECT airport, count(*) FILTER (leaves = 1) AS departures, count(*) FILTER (leaves = 0) AS arrivals,
       count(*) FILTER (cancelled) AS weather_cancelled, count(minutes) AS weather_delayed,
       coalesce(sum(minutes), 0.0) AS weather_minutes,
       (count(*) FILTER (cancelled) + count(minutes)) / count(*) AS disrupted_share
FROM marked GROUP BY airport
"""


def _measured(m: str) -> str:
    value = f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END"
    if m in ("GUST", "SNDP"):
        return f"CASE WHEN {m} = 999.9 THEN 0.0 ELSE {value} END"
    code = 999.9 if m in ("VISIB", "WDSP", "MXSPD") else 99.99 if m == "PRCP" else 9999.9
    shifted = f"WHEN {m} >= 0 AND {m} < 100 THEN {m} + 1000 " if m == "STP" else ""
    return f"CASE WHEN {m} = {code} THEN NULL {shifted}ELSE {value} END"


# Every airport against every station and day, one measure after the other.
_COMPLETE_CTES = _CATALOG_CTES + f""",
flown AS MATERIALIZED (
    SELECT DISTINCT airport FROM airports WHERE airport IN (SELECT ORIGIN FROM flights UNION SELECT DEST FROM flights)
),
distances AS MATERIALIZED (
    SELECT airport, station, min({{'km': 6371.0 * 2 * atan2(sqrt(least(h, 1.0)), sqrt(1 - least(h, 1.0))), 'ord': station_ord}}) AS place
    FROM pair_a WHERE airport IN (SELECT airport FROM flown) GROUP BY ALL
),
station_days AS MATERIALIZED (
    SELECT STATION AS station, DATE, {", ".join(f"max({_measured(m)}) AS {m}" for m in _MEASURES)}
    FROM weather_daily GROUP BY ALL
),
complete_weather AS MATERIALIZED (
    SELECT f.airport, d.DATE, {", ".join(f"n.{m}.v AS {m}" for m in _MEASURES)},
           greatest({", ".join(f"n.{m}.km" for m in _MEASURES)}) AS max_km
    FROM flown f CROSS JOIN (SELECT DISTINCT DATE FROM weather_daily) d
    LEFT JOIN (SELECT airport, DATE,
                      {", ".join(f"min({{'km': place.km, 'ord': place.ord, 'v': {m}}}) FILTER ({m} IS NOT NULL) AS {m}" for m in _MEASURES)}
               FROM distances JOIN station_days USING (station) GROUP BY ALL) n
    ON n.airport = f.airport AND n.DATE = d.DATE
)"""

COMPLETE_WEATHER_SQL = f"WITH {_COMPLETE_CTES} SELECT * FROM complete_weather"

FLIGHTS_ONCE_SQL = f"""
WITH {_COMPLETE_CTES},
once AS MATERIALIZED (
    SELECT DISTINCT * EXCLUDE (source_file) FROM flights
    WHERE CANCELLED = 0 AND ORIGIN IN (SELECT airport FROM airports) AND DEST IN (SELECT airport FROM airports)
)
SELECT FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, CRS_DEP_TIME, ORIGIN, DEST, {_cause("WEATHER_DELAY")} AS WEATHER_DELAY,
       {", ".join(f"{e}.{m} AS {n}_{m}" for e, n in (("o", "ORIGIN"), ("d", "DEST")) for m in _MEASURES)}
FROM once LEFT JOIN complete_weather o ON o.airport = ORIGIN AND o.DATE = FL_DATE
LEFT JOIN complete_weather d ON d.airport = DEST AND d.DATE = FL_DATE"""
