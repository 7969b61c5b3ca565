"""DuckDB SQL stating what the report entry points return, over the landed tables
registered as views under their names. Tests compare each report with its SQL."""

# Every hour of every weather document, typed: the shared first step.
HOURLY_WEATHER_ROWS_SQL = """
WITH hours AS (
  SELECT meteo_location_id, meteo_landing_id, created_on,
         unnest(from_json(meteo_data->'hours', '["JSON"]')) AS h
  FROM meteo_data
), hourly AS (
  SELECT meteo_location_id, meteo_landing_id, created_on,
         (h->'airTemperature'->>'sg')::DECIMAL(18,6) AS air_temperature,
         (h->'humidity'->>'sg')::DECIMAL(18,6) AS humidity,
         (h->'precipitation'->>'sg')::DECIMAL(18,6) AS precipitation,
         (h->'pressure'->>'sg')::DECIMAL(18,6) AS pressure,
         CAST(substr(h->>'time', 1, 19) AS TIMESTAMP) AS meteo_time
  FROM hours
), latest AS (
  SELECT * FROM hourly
  QUALIFY row_number() OVER (PARTITION BY meteo_location_id, meteo_time
                             ORDER BY created_on DESC, meteo_landing_id DESC) = 1
), daily AS (
  SELECT meteo_location_id, CAST(meteo_time AS DATE) AS day, count(*) AS hours,
         min(air_temperature::DOUBLE) AS air_temperature_min,
         max(air_temperature::DOUBLE) AS air_temperature_max,
         avg(air_temperature::DOUBLE) AS air_temperature_avg,
         avg(humidity::DOUBLE) AS humidity_avg, avg(pressure::DOUBLE) AS pressure_avg,
         sum(precipitation::DOUBLE) AS precipitation_sum
  FROM latest GROUP BY ALL
)
"""

HOURLY_AGRO_WEATHER_ROWS_SQL = """
WITH hours AS (
  SELECT meteo_location_id, created_on, unnest(from_json(agro_meteo_data->'hours', '["JSON"]')) AS h
  FROM agro_meteo_data
), hourly AS (
  SELECT meteo_location_id,
         (h->'soilMoisture'->>'sg')::DECIMAL(18,6) AS soil_moisture,
         (h->'soilMoisture10cm'->>'sg')::DECIMAL(18,6) AS soil_moisture_10cm,
         (h->'soilTemperature'->>'sg')::DECIMAL(18,6) AS soil_temperature,
         (h->'soilTemperature10cm'->>'sg')::DECIMAL(18,6) AS soil_temperature_10cm,
         CAST(substr(h->>'time', 1, 19) AS TIMESTAMP) AS meteo_time, created_on
  FROM hours
)
"""

HOURLY_WEATHER_LATEST_SQL = HOURLY_WEATHER_ROWS_SQL + """
SELECT meteo_location_id, meteo_time, air_temperature, humidity, precipitation, pressure, created_on
FROM latest"""

DAILY_WEATHER_BY_LOCATION_SQL = HOURLY_WEATHER_ROWS_SQL + "SELECT * FROM daily"

FIELD_DAILY_WEATHER_SQL = HOURLY_WEATHER_ROWS_SQL + """
SELECT f.field_id, f.meteo_location_id, d.day, d.air_temperature_avg, d.precipitation_sum
FROM farm_fields f JOIN daily d ON d.meteo_location_id = f.meteo_location_id"""

DUPLICATE_WEATHER_HOURS_SQL = HOURLY_WEATHER_ROWS_SQL + """
SELECT meteo_location_id, meteo_time, count(*) AS row_count,
       count(DISTINCT meteo_landing_id) AS document_count,
       count(DISTINCT air_temperature) AS temperature_variants
FROM hourly GROUP BY ALL HAVING count(*) > 1"""

WEATHER_COVERAGE_GAPS_SQL = HOURLY_WEATHER_ROWS_SQL + """
SELECT l.meteo_location_id, CAST(c.day AS DATE) AS day
FROM meteo_locations l,
     generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS c(day)
WHERE NOT EXISTS (SELECT 1 FROM latest x WHERE x.meteo_location_id = l.meteo_location_id
                  AND CAST(x.meteo_time AS DATE) = CAST(c.day AS DATE))"""

STREAM_HOURLY_WEATHER_SQL = HOURLY_WEATHER_ROWS_SQL + """
SELECT meteo_location_id, air_temperature, humidity, precipitation, pressure, meteo_time, created_on
FROM hourly"""

STREAM_HOURLY_AGRO_WEATHER_SQL = HOURLY_AGRO_WEATHER_ROWS_SQL + "SELECT * FROM hourly"

FIELD_TASK_TOTALS_SQL = """
SELECT field_id, season_id, agrotechnical_operation_id, count(*) AS task_count,
       sum(quantity_ha) AS quantity_ha_sum, sum(total_quantity) AS total_quantity_sum
FROM field_tasks GROUP BY ALL"""

CROP_SEASON_INPUTS_SQL = """
SELECT t.crop_id, t.season_id, any_value(c.crop_name) AS crop_name, count(*) AS task_count,
       sum(t.total_quantity) AS total_quantity_sum,
       count(*) FILTER (WHERE t.variety_id IS NOT NULL AND v.variety_id IS NULL) AS unknown_variety_count,
       count(*) FILTER (WHERE v.variety_id IS NOT NULL AND v.crop_id <> t.crop_id) AS variety_mismatch_count
FROM field_tasks t
LEFT JOIN varieties v ON v.variety_id = t.variety_id
LEFT JOIN crops c ON c.crop_id = t.crop_id
GROUP BY t.crop_id, t.season_id"""

ORGANIZATION_FIELD_AREA_SQL = """
SELECT agro_organization_id, count(*) AS field_count, sum(area_ha) AS area_ha_sum,
       count(*) FILTER (WHERE area_ha IS NULL) AS null_area_count
FROM farm_fields GROUP BY ALL"""

TASK_REFERENCE_CHECK_SQL = """
SELECT * FROM (
  SELECT t.field_task_id,
         t.field_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM farm_fields f WHERE f.field_id = t.field_id)
           AS missing_field,
         t.agrotechnical_operation_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM agrotechnical_operations o
           WHERE o.agrotechnical_operation_id = t.agrotechnical_operation_id) AS missing_operation,
         t.variety_id IS NOT NULL AND v.variety_id IS NULL AS missing_variety,
         coalesce(v.variety_id IS NOT NULL AND v.crop_id <> t.crop_id, false) AS variety_crop_mismatch
  FROM field_tasks t LEFT JOIN varieties v ON v.variety_id = t.variety_id)
WHERE missing_field OR missing_operation OR missing_variety OR variety_crop_mismatch"""

WEEKLY_TASK_WORKLOAD_SQL = """
SELECT CAST(date_trunc('week', t.due_date) AS DATE) AS week_start, o.agrotechnical_operation_group_id,
       count(*) AS task_count, sum(t.total_quantity) AS total_quantity_sum
FROM field_tasks t
LEFT JOIN agrotechnical_operations o ON o.agrotechnical_operation_id = t.agrotechnical_operation_id
GROUP BY ALL"""

# Point acceptance: the same pattern as the library's, then a numeric check.
POINTS_SQL = r"""
WITH p AS (
  SELECT {id} AS id, {text} AS text,
         TRY_CAST(regexp_extract({text}, '^POINT\s*\(\s*([-.0-9]+)\s+([-.0-9]+)\s*\)', 1) AS DOUBLE) AS lon,
         TRY_CAST(regexp_extract({text}, '^POINT\s*\(\s*([-.0-9]+)\s+([-.0-9]+)\s*\)', 2) AS DOUBLE) AS lat
  FROM {table}
), v AS (
  SELECT id, lon, lat, coalesce(regexp_matches(text, '^POINT\s*\(\s*([-.0-9]+)\s+([-.0-9]+)\s*\)')
         AND lon IS NOT NULL AND lat IS NOT NULL, false) AS is_valid FROM p
)
"""

FIELD_CENTROID_POINTS_SQL = POINTS_SQL.format(id="field_id", text="centroid_coordinates_wkt",
                                              table="farm_fields") + """
SELECT id AS field_id, CASE WHEN is_valid THEN lon END AS lon, CASE WHEN is_valid THEN lat END AS lat, is_valid
FROM v"""

METEO_LOCATION_POINTS_SQL = POINTS_SQL.format(id="meteo_location_id", text="meteo_coordinates_wkt",
                                              table="meteo_locations") + """
SELECT id AS meteo_location_id, CASE WHEN is_valid THEN lon END AS lon,
       CASE WHEN is_valid THEN lat END AS lat, is_valid
FROM v"""

ENRICHMENT_REJECTS_SQL = r"""
WITH e AS (
  SELECT 'soil' AS feed, field_id AS entity_id, centroid_coordinates_wkt AS point_text
  FROM farm_fields WHERE soil_grid_imported = false
  UNION ALL SELECT 'weather', meteo_location_id, meteo_coordinates_wkt FROM meteo_locations
  UNION ALL SELECT 'agro_weather', meteo_location_id, meteo_coordinates_wkt FROM meteo_locations
)
SELECT feed, entity_id, point_text FROM e
WHERE NOT coalesce(regexp_matches(point_text, '^POINT\s*\(\s*([-.0-9]+)\s+([-.0-9]+)\s*\)')
  AND TRY_CAST(regexp_extract(point_text, '^POINT\s*\(\s*([-.0-9]+)\s+([-.0-9]+)\s*\)', 1) AS DOUBLE) IS NOT NULL
  AND TRY_CAST(regexp_extract(point_text, '^POINT\s*\(\s*([-.0-9]+)\s+([-.0-9]+)\s*\)', 2) AS DOUBLE) IS NOT NULL,
  false)"""

SOIL_LAYER_VALUES_SQL = """
WITH layers AS (
  SELECT response_id, field_id,
         unnest(from_json(soil_grid_data->'properties'->'layers', '["JSON"]')) AS layer
  FROM soil_responses
), depths AS (
  SELECT response_id, field_id, layer->>'name' AS property_name,
         unnest(from_json(layer->'depths', '["JSON"]')) AS depth
  FROM layers
  WHERE layer->>'name' IN ('bdod', 'cec', 'clay', 'nitrogen', 'phh2o', 'sand', 'silt', 'soc')
)
SELECT response_id, field_id, property_name, depth->>'label' AS soil_depth,
       (depth->'values'->>'mean')::DECIMAL(18,6) AS mean_value
FROM depths"""

# Soil profile measures of every field with documents (no created_on).
SOIL_PROFILE_VALUES_SQL = "WITH entries AS (" + SOIL_LAYER_VALUES_SQL + """
), wide AS (
  SELECT field_id, soil_depth,
         max(mean_value) FILTER (WHERE property_name = 'bdod') AS bdod,
         max(mean_value) FILTER (WHERE property_name = 'clay') AS clay,
         max(mean_value) FILTER (WHERE property_name = 'silt') AS silt,
         max(mean_value) FILTER (WHERE property_name = 'sand') AS sand,
         max(mean_value) FILTER (WHERE property_name = 'nitrogen') AS nitrogen,
         max(mean_value) FILTER (WHERE property_name = 'soc') AS soc,
         max(mean_value) FILTER (WHERE property_name = 'phh2o') AS phh2o,
         max(mean_value) FILTER (WHERE property_name = 'cec') AS cec
  FROM entries GROUP BY ALL
), profile AS (
  SELECT field_id, soil_depth,
         (bdod * 0.01)::DECIMAL(5,2) AS bdod, (clay * 0.1)::DECIMAL(5,2) AS clay,
         (silt * 0.1)::DECIMAL(5,2) AS silt, (sand * 0.1)::DECIMAL(5,2) AS sand,
         (nitrogen * 0.01)::DECIMAL(5,2) AS nitrogen, (soc * 0.1)::DECIMAL(5,2) AS soc,
         (phh2o * 0.1)::DECIMAL(5,2) AS phh2o, (cec * 0.1)::DECIMAL(5,2) AS cec
  FROM wide
)
"""

FIELD_TOPSOIL_SQL = SOIL_PROFILE_VALUES_SQL + """
SELECT f.field_id, f.field_name, f.area_ha, p.clay, p.sand, p.silt, p.phh2o, p.soc
FROM farm_fields f JOIN profile p ON p.field_id = f.field_id AND p.soil_depth = '0-5cm'"""

UPSERT_SOIL_LANDING_SQL = """
SELECT field_id, soil_grid_data FROM soil_responses
QUALIFY row_number() OVER (PARTITION BY field_id ORDER BY fetched_at DESC, response_id DESC) = 1"""

SCENE_TIME_RANGES_SQL = """
WITH r AS (
  SELECT meta_path,
         TRY_CAST(substr(content->'request'->'payload'->'input'->'data'->0->'dataFilter'->'timeRange'->>'from', 1, 19)
                  AS TIMESTAMP) AS f,
         TRY_CAST(substr(content->'request'->'payload'->'input'->'data'->0->'dataFilter'->'timeRange'->>'to', 1, 19)
                  AS TIMESTAMP) AS t
  FROM scene_sidecars
)
SELECT meta_path, CASE WHEN f IS NOT NULL AND t IS NOT NULL THEN f END AS interval_from,
       CASE WHEN f IS NOT NULL AND t IS NOT NULL THEN t END AS interval_to,
       f IS NOT NULL AND t IS NOT NULL AS is_valid
FROM r"""

COMPLETE_SCENES_SQL = """
SELECT sat_metadata_id, has_image, has_sidecar, has_image AND has_sidecar AS complete FROM (
  SELECT s.sat_metadata_id,
         EXISTS (SELECT 1 FROM scene_tiles t WHERE t.image_path = s.image_path) AS has_image,
         EXISTS (SELECT 1 FROM scene_sidecars c WHERE c.meta_path = s.response_meta_path) AS has_sidecar
  FROM satellite_metadata s)"""

VEGETATION_REJECTS_SQL = "WITH ranges AS (" + SCENE_TIME_RANGES_SQL + """
), checks AS (
  SELECT s.sat_metadata_id, s.field_id,
         EXISTS (SELECT 1 FROM scene_tiles t WHERE t.image_path = s.image_path) AS has_image,
         (SELECT bool_or(r.is_valid) FROM ranges r WHERE r.meta_path = s.response_meta_path) AS valid
  FROM satellite_metadata s
)
SELECT sat_metadata_id, field_id,
       CASE WHEN NOT has_image AND valid IS NULL THEN 'missing_both'
            WHEN NOT has_image THEN 'missing_image'
            WHEN valid IS NULL THEN 'missing_sidecar'
            ELSE 'invalid_time_range' END AS reason
FROM checks WHERE NOT has_image OR valid IS NULL OR NOT valid"""

SCENE_BAND_COUNTS_SQL = """
SELECT image_path,
       sum(len(list_filter(b4, lambda x: x IS NOT NULL AND NOT isnan(x)))
           + len(list_filter(b8, lambda x: x IS NOT NULL AND NOT isnan(x))))::BIGINT AS sample_count,
       sum(len(b4) + len(b8)
           - len(list_filter(b4, lambda x: x IS NOT NULL AND NOT isnan(x)))
           - len(list_filter(b8, lambda x: x IS NOT NULL AND NOT isnan(x))))::BIGINT AS no_data_count
FROM scene_tiles GROUP BY image_path"""

REWRITE_ZONE_PATHS_SQL = """
SELECT sat_metadata_id, replace(image_path, '/landing/', '/raw_zone/') AS image_path,
       replace(response_meta_path, '/landing/', '/raw_zone/') AS response_meta_path
FROM satellite_metadata"""

HIGH_WATER_MARKS_SQL = """
WITH m AS (
  SELECT 'field_tasks' AS table_name, max(created_on) AS m FROM field_tasks
  UNION ALL SELECT 'meteo_data', max(created_on) FROM meteo_data
  UNION ALL SELECT 'agro_meteo_data', max(created_on) FROM agro_meteo_data
  UNION ALL SELECT 'satellite_metadata', max(created_on) FROM satellite_metadata
)
SELECT table_name, coalesce(m, TIMESTAMP '1970-01-01 00:00:00') AS mark_ts,
       coalesce(CAST(m AS DATE), DATE '2000-01-01') AS mark_date
FROM m"""

STAGE_CROPS_SQL = "SELECT crop_id, crop_name FROM crops"
STAGE_VARIETIES_SQL = "SELECT variety_id, crop_id, variety_name FROM varieties"
STAGE_AGROTECHNICAL_OPERATIONS_SQL = """
SELECT agrotechnical_operation_id, agrotechnical_operation_name, agrotechnical_operation_group_id
FROM agrotechnical_operations"""
STAGE_METEO_LOCATIONS_SQL = """
SELECT meteo_location_id, meteo_location_name, meteo_coordinates_wkt FROM meteo_locations"""
STREAM_FIELD_TASKS_STAGING_SQL = "SELECT * FROM field_tasks"

GROWING_DEGREE_DAYS_SQL = HOURLY_WEATHER_ROWS_SQL + """
SELECT meteo_location_id, CAST(date_trunc('month', day) AS DATE) AS month,
       count(*) FILTER (WHERE air_temperature_min IS NOT NULL AND air_temperature_max IS NOT NULL) AS days,
       count(*) FILTER (WHERE air_temperature_min IS NULL OR air_temperature_max IS NULL)
         AS days_without_temperature,
       sum(greatest((air_temperature_min + air_temperature_max) / 2 - 10.0, 0.0))
         FILTER (WHERE air_temperature_min IS NOT NULL AND air_temperature_max IS NOT NULL) AS growing_degree_days
FROM daily GROUP BY ALL"""

FIELD_WEATHER_ANOMALIES_SQL = HOURLY_WEATHER_ROWS_SQL + """
, monthly AS (
  SELECT meteo_location_id, month(day) AS m, avg(air_temperature_avg) AS month_mean
  FROM daily WHERE air_temperature_avg IS NOT NULL GROUP BY ALL
)
SELECT f.field_id, f.meteo_location_id, d.day, d.air_temperature_avg, mo.month_mean,
       d.air_temperature_avg - mo.month_mean AS anomaly
FROM farm_fields f
JOIN daily d ON d.meteo_location_id = f.meteo_location_id
LEFT JOIN monthly mo ON mo.meteo_location_id = d.meteo_location_id AND mo.m = month(d.day)"""

SCENE_CLOUD_SHARE_SQL = "WITH ranges AS (" + SCENE_TIME_RANGES_SQL + """
), counts AS (""" + SCENE_BAND_COUNTS_SQL + """
), keys AS (
  SELECT s.field_id, s.image_path, arg_min(r.interval_to, s.response_meta_path) AS interval_to
  FROM satellite_metadata s JOIN ranges r ON r.meta_path = s.response_meta_path AND r.is_valid
  WHERE EXISTS (SELECT 1 FROM scene_tiles t WHERE t.image_path = s.image_path)
  GROUP BY s.field_id, s.image_path
)
SELECT k.field_id, k.image_path, k.interval_to, c.sample_count, c.no_data_count,
       CASE WHEN c.sample_count + c.no_data_count > 0
            THEN c.no_data_count / (c.sample_count + c.no_data_count) END AS no_data_share
FROM keys k JOIN counts c ON c.image_path = k.image_path"""

DAILY_AGRO_WEATHER_BY_LOCATION_SQL = """
WITH hours AS (
  SELECT meteo_location_id, meteo_landing_id, created_on,
         unnest(from_json(agro_meteo_data->'hours', '["JSON"]')) AS h
  FROM agro_meteo_data
), hourly AS (
  SELECT meteo_location_id, meteo_landing_id, created_on,
         (h->'soilMoisture'->>'sg')::DECIMAL(18,6) AS soil_moisture,
         (h->'soilMoisture10cm'->>'sg')::DECIMAL(18,6) AS soil_moisture_10cm,
         (h->'soilTemperature'->>'sg')::DECIMAL(18,6) AS soil_temperature,
         (h->'soilTemperature10cm'->>'sg')::DECIMAL(18,6) AS soil_temperature_10cm,
         CAST(substr(h->>'time', 1, 19) AS TIMESTAMP) AS meteo_time
  FROM hours
), latest AS (
  SELECT * FROM hourly
  QUALIFY row_number() OVER (PARTITION BY meteo_location_id, meteo_time
                             ORDER BY created_on DESC, meteo_landing_id DESC) = 1
)
SELECT meteo_location_id, CAST(meteo_time AS DATE) AS day, count(*) AS hours,
       avg(soil_moisture::DOUBLE) AS soil_moisture_avg, avg(soil_moisture_10cm::DOUBLE) AS soil_moisture_10cm_avg,
       avg(soil_temperature::DOUBLE) AS soil_temperature_avg,
       avg(soil_temperature_10cm::DOUBLE) AS soil_temperature_10cm_avg
FROM latest GROUP BY ALL"""

NEAREST_METEO_LOCATION_SQL = r"""
WITH f AS (
  SELECT field_id, meteo_location_id, regexp_extract_all(regexp_extract(centroid_coordinates_wkt,
    '^POINT\s*\(\s*[-.0-9]+\s+[-.0-9]+\s*\)'), '[-.0-9]+') AS p FROM farm_fields
), l AS (
  SELECT meteo_location_id AS id, regexp_extract_all(regexp_extract(meteo_coordinates_wkt,
    '^POINT\s*\(\s*[-.0-9]+\s+[-.0-9]+\s*\)'), '[-.0-9]+') AS p FROM meteo_locations
), pairs AS (
  SELECT field_id, meteo_location_id, id, TRY_CAST(f.p[1] AS DOUBLE) AS x, TRY_CAST(f.p[2] AS DOUBLE) AS y,
         TRY_CAST(l.p[1] AS DOUBLE) AS u, TRY_CAST(l.p[2] AS DOUBLE) AS v FROM f, l
), d AS (
  SELECT field_id, meteo_location_id, id, CAST(round(2 * 6371008.8 * asin(sqrt(
    pow(sin(radians(v - y) / 2), 2) + cos(radians(y)) * cos(radians(v)) * pow(sin(radians(u - x) / 2), 2)))) AS BIGINT) AS m
  FROM pairs WHERE abs(x) <= 180 AND abs(u) <= 180 AND abs(y) <= 90 AND abs(v) <= 90
)
SELECT field_id, arg_min(id, (m, id)) AS nearest_location_id, min(m) AS nearest_m,
       any_value(meteo_location_id) AS assigned_location_id, min(m) FILTER (WHERE id = meteo_location_id) AS assigned_m
FROM d GROUP BY field_id"""

FIELD_SOIL_MOISTURE_DEFICIT_SQL = """
WITH h AS (
  SELECT meteo_location_id, meteo_landing_id, created_on, unnest(from_json(agro_meteo_data->'hours', '["JSON"]')) AS h
  FROM agro_meteo_data
), latest AS (
  SELECT meteo_location_id, (h->'soilMoisture'->>'sg')::DECIMAL(18,6) AS moisture,
         CAST(substr(h->>'time', 1, 19) AS TIMESTAMP) AS meteo_time
  FROM h QUALIFY row_number() OVER (PARTITION BY meteo_location_id, substr(h->>'time', 1, 19)
                                    ORDER BY created_on DESC, meteo_landing_id DESC) = 1
), days AS (
  SELECT meteo_location_id, CAST(meteo_time AS DATE) AS day, sum(moisture) AS total, count(moisture) AS n
  FROM latest WHERE moisture IS NOT NULL GROUP BY ALL
), judged AS (
  SELECT f.field_id, d.day, d.total, d.n,
         (SELECT arg_max(t.crop_id, (t.due_date, t.field_task_id)) FROM field_tasks t WHERE t.field_id = f.field_id
          AND t.crop_id IS NOT NULL AND t.due_date <= d.day) AS crop_id
  FROM farm_fields f JOIN days d ON d.meteo_location_id = f.meteo_location_id
)
SELECT field_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS judged_days,
       count(*) FILTER (WHERE total < min_soil_moisture * n) AS deficit_days
FROM judged JOIN crop_moisture_limits USING (crop_id) WHERE min_soil_moisture IS NOT NULL GROUP BY ALL"""

REFERENCE_SQL = {
    "nearest_meteo_location": NEAREST_METEO_LOCATION_SQL,
    "field_soil_moisture_deficit": FIELD_SOIL_MOISTURE_DEFICIT_SQL,
    "daily_agro_weather_by_location": DAILY_AGRO_WEATHER_BY_LOCATION_SQL,
    "scene_cloud_share": SCENE_CLOUD_SHARE_SQL,
    "field_weather_anomalies": FIELD_WEATHER_ANOMALIES_SQL,
    "growing_degree_days": GROWING_DEGREE_DAYS_SQL,
    "hourly_weather_latest": HOURLY_WEATHER_LATEST_SQL,
    "daily_weather_by_location": DAILY_WEATHER_BY_LOCATION_SQL,
    "field_daily_weather": FIELD_DAILY_WEATHER_SQL,
    "duplicate_weather_hours": DUPLICATE_WEATHER_HOURS_SQL,
    "weather_coverage_gaps": WEATHER_COVERAGE_GAPS_SQL,
    "stream_hourly_weather": STREAM_HOURLY_WEATHER_SQL,
    "stream_hourly_agro_weather": STREAM_HOURLY_AGRO_WEATHER_SQL,
    "field_task_totals": FIELD_TASK_TOTALS_SQL,
    "crop_season_inputs": CROP_SEASON_INPUTS_SQL,
    "organization_field_area": ORGANIZATION_FIELD_AREA_SQL,
    "task_reference_check": TASK_REFERENCE_CHECK_SQL,
    "weekly_task_workload": WEEKLY_TASK_WORKLOAD_SQL,
    "field_centroid_points": FIELD_CENTROID_POINTS_SQL,
    "meteo_location_points": METEO_LOCATION_POINTS_SQL,
    "enrichment_rejects": ENRICHMENT_REJECTS_SQL,
    "soil_layer_values": SOIL_LAYER_VALUES_SQL,
    "field_topsoil": FIELD_TOPSOIL_SQL,
    "upsert_soil_landing": UPSERT_SOIL_LANDING_SQL,
    "scene_time_ranges": SCENE_TIME_RANGES_SQL,
    "complete_scenes": COMPLETE_SCENES_SQL,
    "vegetation_rejects": VEGETATION_REJECTS_SQL,
    "scene_band_counts": SCENE_BAND_COUNTS_SQL,
    "rewrite_zone_paths": REWRITE_ZONE_PATHS_SQL,
    "high_water_marks": HIGH_WATER_MARKS_SQL,
    "stage_crops": STAGE_CROPS_SQL,
    "stage_varieties": STAGE_VARIETIES_SQL,
    "stage_agrotechnical_operations": STAGE_AGROTECHNICAL_OPERATIONS_SQL,
    "stage_meteo_locations": STAGE_METEO_LOCATIONS_SQL,
    "stream_field_tasks_staging": STREAM_FIELD_TASKS_STAGING_SQL,
}
