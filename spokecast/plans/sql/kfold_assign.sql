WITH drawn AS (
    SELECT row_id, ('0x' || substr(md5('42:0:' || row_id), 1, 8))::BIGINT AS draw
    FROM rentals_train
)
SELECT row_id, (draw % 20)::INT AS fold_20, (draw % 5)::INT AS fold_5, (draw % 2)::INT AS fold_2
FROM drawn
