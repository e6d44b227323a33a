SELECT * FROM {{compacted_rows}}
