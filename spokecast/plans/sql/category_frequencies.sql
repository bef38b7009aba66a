WITH cells AS (
    SELECT
        unnest(['datetime', 'season', 'holiday', 'workingday', 'weather']) AS column_name,
        unnest([
            datetime::VARCHAR,
            season::VARCHAR,
            holiday::VARCHAR,
            workingday::VARCHAR,
            weather::VARCHAR
        ]) AS value
    FROM rentals_train
    UNION ALL
    SELECT
        unnest(['station_name', 'area_kind', 'sheltered', 'opened_on', 'remarks']) AS column_name,
        unnest([
            station_name::VARCHAR,
            area_kind::VARCHAR,
            sheltered::VARCHAR,
            opened_on::VARCHAR,
            remarks::VARCHAR
        ]) AS value
    FROM stations
)
SELECT column_name, value AS level, count(*) AS n
FROM cells
GROUP BY column_name, value
QUALIFY count(*) OVER (PARTITION BY column_name) <= 50
