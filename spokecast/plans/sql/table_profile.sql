WITH cells AS (
    SELECT 'rentals_train' AS table_name, row_id AS id, unnest([
        {'name': 'datetime', 'discrete': true, 'present': datetime IS NOT NULL},
        {'name': 'season', 'discrete': true, 'present': season IS NOT NULL},
        {'name': 'holiday', 'discrete': true, 'present': holiday IS NOT NULL},
        {'name': 'workingday', 'discrete': true, 'present': workingday IS NOT NULL},
        {'name': 'weather', 'discrete': true, 'present': weather IS NOT NULL},
        {'name': 'temp', 'discrete': false, 'present': isfinite(temp) IS TRUE},
        {'name': 'atemp', 'discrete': false, 'present': isfinite(atemp) IS TRUE},
        {'name': 'humidity', 'discrete': false, 'present': isfinite(humidity) IS TRUE},
        {'name': 'windspeed', 'discrete': false, 'present': isfinite(windspeed) IS TRUE},
        {'name': 'casual', 'discrete': false, 'present': casual IS NOT NULL},
        {'name': 'registered', 'discrete': false, 'present': registered IS NOT NULL},
        {'name': 'count', 'discrete': false, 'present': count IS NOT NULL}
    ], recursive := true)
    FROM rentals_train
    UNION ALL
    SELECT 'rentals_test' AS table_name, row_id AS id, unnest([
        {'name': 'datetime', 'discrete': true, 'present': datetime IS NOT NULL},
        {'name': 'season', 'discrete': true, 'present': season IS NOT NULL},
        {'name': 'holiday', 'discrete': true, 'present': holiday IS NOT NULL},
        {'name': 'workingday', 'discrete': true, 'present': workingday IS NOT NULL},
        {'name': 'weather', 'discrete': true, 'present': weather IS NOT NULL},
        {'name': 'temp', 'discrete': false, 'present': isfinite(temp) IS TRUE},
        {'name': 'atemp', 'discrete': false, 'present': isfinite(atemp) IS TRUE},
        {'name': 'humidity', 'discrete': false, 'present': isfinite(humidity) IS TRUE},
        {'name': 'windspeed', 'discrete': false, 'present': isfinite(windspeed) IS TRUE}
    ], recursive := true)
    FROM rentals_test
    UNION ALL
    SELECT 'stations' AS table_name, station_id AS id, unnest([
        {'name': 'station_name', 'discrete': true, 'present': station_name IS NOT NULL},
        {'name': 'area_kind', 'discrete': true, 'present': area_kind IS NOT NULL},
        {'name': 'docks', 'discrete': false, 'present': docks IS NOT NULL},
        {'name': 'elevation', 'discrete': false, 'present': isfinite(elevation) IS TRUE},
        {'name': 'sheltered', 'discrete': true, 'present': sheltered IS NOT NULL},
        {'name': 'opened_on', 'discrete': true, 'present': opened_on IS NOT NULL},
        {'name': 'remarks', 'discrete': true, 'present': remarks IS NOT NULL}
    ], recursive := true)
    FROM stations
)
SELECT
    table_name,
    count(DISTINCT id) AS n_rows,
    count(DISTINCT name)::INT AS n_columns,
    (count(DISTINCT name) FILTER (present AND discrete))::INT AS discrete_columns,
    (count(DISTINCT name) FILTER (present AND NOT discrete))::INT AS continuous_columns,
    (count(DISTINCT name) - count(DISTINCT name) FILTER (present))::INT AS all_missing_columns,
    count(*) FILTER (NOT present) AS missing_cells,
    count(DISTINCT id) - count(DISTINCT id) FILTER (NOT present) AS complete_rows
FROM cells
GROUP BY table_name
