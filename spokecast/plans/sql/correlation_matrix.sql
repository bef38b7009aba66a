WITH complete AS (
    SELECT *
    FROM rentals_train
    WHERE COLUMNS('^(datetime|season|holiday|workingday|weather|casual|registered|count)$') NOT NULL
        AND isfinite(temp) AND isfinite(atemp) AND isfinite(humidity) AND isfinite(windspeed)
), codes AS (
    SELECT
        row_id,
        unnest(['season', 'holiday', 'workingday', 'weather']) AS column_name,
        unnest([
            season::INT,
            holiday::INT,
            workingday::INT,
            weather::INT
        ]) AS value
    FROM complete
), levels AS (
    SELECT column_name, value AS level
    FROM codes
    GROUP BY column_name, value
    QUALIFY count(*) OVER (PARTITION BY column_name) <= 20
), variables AS (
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
    FROM complete
    UNION ALL
    SELECT row_id, column_name || '_' || level, (value = level)::DOUBLE
    FROM codes JOIN levels USING (column_name)
)
SELECT
    a.column_name AS x,
    b.column_name AS y,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value) END AS corr
FROM variables a JOIN variables b USING (row_id)
GROUP BY a.column_name, b.column_name
