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
), bins AS (
    SELECT *, unnest(generate_series(1, if(low = high, 1, 30)))::INT AS bin FROM ranges
)
SELECT
    column_name,
    bin,
    bins.low + (bin - 1) * (bins.high - bins.low) / 30 AS bin_low,
    bins.low + bin * (bins.high - bins.low) / 30 AS bin_high,
    count(value) AS n
FROM bins LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
