SELECT
    station_id,
    city_id,
    nullif(nullif(station_name, ''), 'NA') AS station_name,
    nullif(nullif(area_kind, ''), 'NA') AS area_kind,
    docks,
    CASE WHEN isfinite(elevation) THEN elevation END AS elevation,
    sheltered,
    opened_on,
    nullif(nullif(remarks, ''), 'NA') AS remarks
FROM stations
