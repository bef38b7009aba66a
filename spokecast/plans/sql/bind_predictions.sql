SELECT DISTINCT
    candidate_id,
    l.row_id,
    t.row_id IS NOT NULL AS matched,
    strftime(datetime, '%Y-%m-%d %H:%M:%S') AS datetime,
    CASE WHEN isfinite(prediction) THEN exp(prediction) END AS count
FROM heldout_log l LEFT JOIN rentals_train t ON l.row_id = t.row_id
