-- Every message with its typed fields, and the reason why the metric jobs can't use it, if any.
WITH typed AS (
  SELECT *,
    {{json_id:trip_id}} AS trip_id,
    {{json_id:driver_id}} AS driver_id,
    {{json_id:passenger_id}} AS passenger_id,
    date_trunc('millisecond', {{instant:(doc ->> 'start_time')}}) AS start_time,
    date_trunc('millisecond', {{instant:(doc ->> 'end_time')}}) AS end_time,
    {{json_int:start_location_id}} AS start_location_id,
    {{json_int:end_location_id}} AS end_location_id,
    {{json_measure:distance_km}} AS distance_km,
    {{json_measure:duration_min}} AS duration_min,
    {{json_measure:price}} AS price,
    {{json_measure:surge_multiplier}} AS surge_multiplier
  FROM (SELECT *, {{object:payload}} AS doc FROM trip_messages)
), checked AS (
  SELECT *,
    CASE
      WHEN (doc ->> 'trip_id') IS NOT NULL AND trip_id IS NULL
        THEN 'trip_id'
      WHEN (doc ->> 'driver_id') IS NOT NULL AND driver_id IS NULL
        THEN 'driver_id'
      WHEN (doc ->> 'passenger_id') IS NOT NULL AND passenger_id IS NULL
        THEN 'passenger_id'
      WHEN (doc ->> 'start_time') IS NOT NULL AND start_time IS NULL
        THEN 'start_time'
      WHEN (doc ->> 'end_time') IS NOT NULL AND end_time IS NULL
        THEN 'end_time'
      WHEN (doc ->> 'start_location_id') IS NOT NULL AND start_location_id IS NULL
        AND coalesce(isfinite({{json_number:start_location_id}}), true)
        THEN 'start_location_id'
      WHEN (doc ->> 'end_location_id') IS NOT NULL AND end_location_id IS NULL
        AND coalesce(isfinite({{json_number:end_location_id}}), true)
        THEN 'end_location_id'
      WHEN (doc ->> 'distance_km') IS NOT NULL AND {{json_number:distance_km}} IS NULL
        THEN 'distance_km'
      WHEN (doc ->> 'duration_min') IS NOT NULL AND {{json_number:duration_min}} IS NULL
        THEN 'duration_min'
      WHEN (doc ->> 'price') IS NOT NULL AND {{json_number:price}} IS NULL
        THEN 'price'
      WHEN (doc ->> 'surge_multiplier') IS NOT NULL AND {{json_number:surge_multiplier}} IS NULL
        THEN 'surge_multiplier'
    END AS field
  FROM typed
)
SELECT *,
  CASE WHEN regexp_full_match(coalesce(payload, ''), '\s*') THEN 'empty'
       WHEN doc IS NULL THEN 'not_object'
       WHEN field IS NOT NULL THEN 'unfit_field'
       WHEN start_time IS NULL THEN 'no_start_time'
  END AS reason
FROM checked
