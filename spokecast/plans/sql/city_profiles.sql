WITH observed AS (
    SELECT
        *,
        (datetime IS NULL)::INT
        + (season IS NULL)::INT
        + (holiday IS NULL)::INT
        + (workingday IS NULL)::INT
        + (weather IS NULL)::INT
        + (CASE WHEN isfinite(temp) THEN temp END IS NULL)::INT
        + (CASE WHEN isfinite(atemp) THEN atemp END IS NULL)::INT
        + (CASE WHEN isfinite(humidity) THEN humidity END IS NULL)::INT
        + (CASE WHEN isfinite(windspeed) THEN windspeed END IS NULL)::INT
        + (casual IS NULL)::INT
        + (registered IS NULL)::INT
        + (count IS NULL)::INT AS missing,
        CASE WHEN isfinite(temp) AND count IS NOT NULL THEN temp END AS x,
        CASE WHEN isfinite(temp) THEN count END AS y
    FROM rentals_train
)
SELECT
    city_id,
    city_name,
    count(row_id) AS n_rows,
    count(DISTINCT station_id) AS n_stations,
    coalesce(sum(missing), 0)::BIGINT AS missing_cells,
    count(*) FILTER (missing = 0) AS complete_rows,
    avg(count) AS mean_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS temp_count_corr
FROM cities FULL JOIN observed USING (city_id)
GROUP BY ALL
