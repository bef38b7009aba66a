WITH entries AS (
    SELECT *, arg_min(fold, candidate_id) OVER (PARTITION BY row_id) AS row_fold
    FROM (SELECT DISTINCT candidate_id, row_id, fold, prediction FROM heldout_log)
    WHERE isfinite(prediction)
), contents AS (
    SELECT
        candidate_id,
        count(*) AS n_rows,
        count(*) FILTER (fold <> row_fold) AS n_other_fold,
        list((row_id, prediction) ORDER BY row_id) AS content
    FROM entries
    GROUP BY candidate_id
), verdicts AS (
    SELECT *, nullif(min(candidate_id) OVER (PARTITION BY content), candidate_id) AS duplicate_of
    FROM contents
)
SELECT
    candidate_id,
    coalesce(v.n_rows, 0) AS n_rows,
    coalesce(v.n_other_fold, 0) AS n_other_fold,
    duplicate_of,
    CASE
        WHEN v.n_rows IS NULL THEN 'empty'
        WHEN v.n_other_fold > 0 THEN 'other_folds'
        WHEN duplicate_of IS NOT NULL THEN 'duplicate'
        ELSE 'kept'
    END AS status
FROM (SELECT candidate_id FROM candidates UNION SELECT candidate_id FROM heldout_log)
LEFT JOIN verdicts v USING (candidate_id)
