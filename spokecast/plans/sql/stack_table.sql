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
), kept AS (
    SELECT candidate_id FROM verdicts WHERE n_other_fold = 0 AND duplicate_of IS NULL
), by_row AS (
    SELECT
        row_id,
        map_from_entries(list((candidate_id, prediction))) AS logged,
        (SELECT list(k.candidate_id ORDER BY k.candidate_id) FROM kept k) AS ids
    FROM entries JOIN kept USING (candidate_id)
    GROUP BY row_id
)
SELECT row_id, ln(count) AS y, [logged[id] FOR id IN ids] AS predictions
FROM by_row JOIN rentals_train USING (row_id)
WHERE count > 0
