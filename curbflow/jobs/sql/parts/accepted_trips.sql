SELECT * FROM {{decoded_messages}} WHERE reason IS NULL
