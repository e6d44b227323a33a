WITH target AS {{history}},
source AS (SELECT * EXCLUDE (offset_id, arrived_at, vehicle_type) FROM {{current_trips}})
SELECT *, 'kept' AS action FROM target ANTI JOIN source USING (trip_id)
UNION ALL SELECT *, 'updated' FROM source SEMI JOIN target USING (trip_id)
UNION ALL SELECT *, 'inserted' FROM source ANTI JOIN target USING (trip_id)
