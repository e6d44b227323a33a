SELECT *, {{bound:range_start}} AS earliest, {{bound:range_end}} AS latest,
  (coalesce(range_start, '') = '' OR earliest IS NOT NULL)
  AND (coalesce(range_end, '') = '' OR latest IS NOT NULL)
  AND (endpoint = 'location' OR (endpoint IN ('driver', 'passenger') AND entity_id IS NOT NULL))
    AS is_valid
FROM lookup_requests
