WITH levels AS (
    SELECT
        list_sort(list_distinct(list(t.city_id))) AS cities,
        list_sort(list_distinct(list(area_kind))) AS areas
    FROM rentals_train t LEFT JOIN stations USING (station_id)
), scoring AS (
    SELECT
        row_id,
        t.city_id,
        area_kind,
        (SELECT cities FROM levels) AS city_levels,
        (SELECT areas FROM levels) AS area_levels
    FROM rentals_test t LEFT JOIN stations USING (station_id)
)
SELECT
    row_id,
    CASE WHEN list_contains(city_levels, city_id)
        THEN [(level = city_id)::INT FOR level IN city_levels[2:]] END AS city_indicators,
    CASE WHEN list_contains(area_levels, area_kind)
        THEN [(level = area_kind)::INT FOR level IN area_levels[2:]] END AS area_indicators
FROM scoring
