WITH numbers AS (
    SELECT
        unnest(['season', 'holiday', 'workingday', 'weather', 'station_id']) AS column_name,
        unnest([
            season::BIGINT,
            holiday::BIGINT,
            workingday::BIGINT,
            weather::BIGINT,
            station_id::BIGINT
        ]) AS value
    FROM rentals_train
    UNION ALL
    SELECT 'docks', docks FROM stations
), levels AS (
    SELECT column_name, value AS number, value::VARCHAR AS level FROM numbers
    UNION
    SELECT 'area_kind', NULL, area_kind FROM stations
)
SELECT
    column_name,
    level,
    row_number() OVER (PARTITION BY column_name ORDER BY number, level) AS position
FROM levels
WHERE level IS NOT NULL
