SELECT * EXCLUDE (arrived_at) FROM {{segment_rows}}
