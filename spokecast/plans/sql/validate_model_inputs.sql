WITH both_sources AS (
    SELECT 'train' AS source, * FROM rentals_train
    UNION ALL BY NAME
    SELECT 'test' AS source, * FROM rentals_test
), checked AS (
    SELECT source, row_id, unnest([
        {'name': 'datetime', 'problem': 'null', 'found': datetime IS NULL},
        {'name': 'season', 'problem': 'null', 'found': season IS NULL},
        {'name': 'holiday', 'problem': 'null', 'found': holiday IS NULL},
        {'name': 'workingday', 'problem': 'null', 'found': workingday IS NULL},
        {'name': 'weather', 'problem': 'null', 'found': weather IS NULL},
        {'name': 'temp', 'problem': 'null', 'found': temp IS NULL},
        {'name': 'atemp', 'problem': 'null', 'found': atemp IS NULL},
        {'name': 'humidity', 'problem': 'null', 'found': humidity IS NULL},
        {'name': 'windspeed', 'problem': 'null', 'found': windspeed IS NULL},
        {'name': 'temp', 'problem': 'not_finite', 'found': NOT isfinite(temp)},
        {'name': 'atemp', 'problem': 'not_finite', 'found': NOT isfinite(atemp)},
        {'name': 'humidity', 'problem': 'not_finite', 'found': NOT isfinite(humidity)},
        {'name': 'windspeed', 'problem': 'not_finite', 'found': NOT isfinite(windspeed)},
        {'name': 'season', 'problem': 'unknown_code', 'found': season NOT BETWEEN 1 AND 4},
        {'name': 'holiday', 'problem': 'unknown_code', 'found': holiday NOT BETWEEN 0 AND 1},
        {'name': 'workingday', 'problem': 'unknown_code', 'found': workingday NOT BETWEEN 0 AND 1},
        {'name': 'weather', 'problem': 'unknown_code', 'found': weather NOT BETWEEN 1 AND 4},
        {'name': 'count', 'problem': 'null', 'found': source = 'train' AND count IS NULL},
        {'name': 'count', 'problem': 'not_positive', 'found': count <= 0},
        {'name': 'count', 'problem': 'sum_mismatch', 'found': casual::HUGEINT + registered <> count}
    ], recursive := true)
    FROM both_sources
)
SELECT source, name AS column_name, problem, count(*) AS n, min(row_id) AS first_row_id
FROM checked
WHERE found
GROUP BY ALL
