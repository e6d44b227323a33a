SELECT offset_id, trip_id, driver_id, passenger_id, start_time, end_time, start_location_id,
  end_location_id, distance_km, duration_min, price, surge_multiplier
FROM {{decoded_messages}}
WHERE reason IS NULL OR reason = 'no_start_time'
