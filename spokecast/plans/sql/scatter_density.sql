WITH cells AS (
    SELECT
        row_id,
        unnest(['temp', 'atemp', 'humidity', 'windspeed', 'casual', 'registered', 'count']) AS column_name,
        unnest([
            temp::DOUBLE,
            atemp::DOUBLE,
            humidity::DOUBLE,
            windspeed::DOUBLE,
            casual::DOUBLE,
            registered::DOUBLE,
            count::DOUBLE
        ]) AS value
    FROM rentals_train
), ranges AS (
    SELECT column_name, min(value) AS low, max(value) AS high
    FROM cells
    WHERE isfinite(value)
    GROUP BY column_name
), binned AS (
    SELECT *, if(low = high, 1, least(30, 1 + floor(30 * (value - low) / (high - low))))::INT AS bin
    FROM cells JOIN ranges USING (column_name)
    WHERE isfinite(value)
)
SELECT
    x.column_name AS x_column,
    x.bin AS x_bin,
    y.bin AS count_bin,
    count(*) AS n,
    avg(x.value) AS mean_x,
    avg(y.value) AS mean_count
FROM binned x JOIN binned y USING (row_id)
WHERE x.column_name IN ('registered', 'temp') AND y.column_name = 'count'
GROUP BY ALL
