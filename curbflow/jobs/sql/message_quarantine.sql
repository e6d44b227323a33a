SELECT offset_id, reason, field, payload FROM {{decoded_messages}} WHERE reason IS NOT NULL
