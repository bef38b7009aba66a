WITH pairs AS (
    SELECT DISTINCT candidate_id, row_id, fold, prediction, ln(count) AS y
    FROM heldout_log JOIN rentals_train USING (row_id)
    WHERE isfinite(prediction) AND count > 0
), scores AS (
    SELECT
        candidate_id,
        fold,
        count(*) AS n,
        sqrt(avg((y - prediction) ** 2)) AS rmse,
        avg(abs(y - prediction)) AS mae,
        CASE WHEN min(y) < max(y) AND min(prediction) < max(prediction)
            THEN corr(y, prediction) ** 2 END AS rsq
    FROM pairs
    GROUP BY candidate_id, fold
), metrics AS (
    SELECT * FROM scores UNPIVOT INCLUDE NULLS (value FOR metric IN (rmse, mae, rsq))
), means AS (
    SELECT family, metric, candidate_id, avg(value) AS mean
    FROM metrics JOIN candidates USING (candidate_id)
    WHERE value IS NOT NULL
    GROUP BY ALL
), tied AS (
    SELECT *, if(metric = 'rsq', -mean, mean) AS loss
    FROM means
    QUALIFY loss - min(loss) OVER (PARTITION BY family, metric) <= 1e-9
)
SELECT family, metric, min(candidate_id) AS candidate_id, arg_min(mean, candidate_id) AS mean
FROM tied
GROUP BY family, metric
