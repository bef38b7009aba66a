WITH pairs AS (
    SELECT DISTINCT candidate_id, row_id, fold, prediction, ln(count) AS y
    FROM heldout_log JOIN rentals_train USING (row_id)
    WHERE isfinite(prediction) AND count > 0
), errors AS (
    SELECT candidate_id, row_id, y - prediction AS miss FROM pairs
)
SELECT
    a.candidate_id AS candidate_a,
    b.candidate_id AS candidate_b,
    count(*) AS n,
    CASE WHEN min(a.miss) < max(a.miss) AND min(b.miss) < max(b.miss)
        THEN corr(a.miss, b.miss) END AS corr
FROM errors a JOIN errors b ON a.row_id = b.row_id AND a.candidate_id < b.candidate_id
GROUP BY a.candidate_id, b.candidate_id
