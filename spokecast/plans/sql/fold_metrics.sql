WITH pairs AS (
    SELECT DISTINCT candidate_id, row_id, fold, prediction, ln(count) AS y
    FROM heldout_log JOIN rentals_train USING (row_id)
    WHERE isfinite(prediction) AND count > 0
)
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
