SELECT doc ->> 'passenger_id' AS passenger_id, {{json_measure:price}} AS price
FROM (SELECT {{object:payload}} AS doc FROM trip_messages)
WHERE doc IS NOT NULL AND ((doc ->> 'price') IS NULL OR {{json_number:price}} IS NOT NULL)
