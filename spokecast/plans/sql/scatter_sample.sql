SELECT row_id, city_id, temp, registered, count
FROM rentals_train
WHERE registered IS NOT NULL AND count IS NOT NULL AND isfinite(temp)
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY md5('42:plot:' || row_id), row_id) <= 200
