SELECT transaction_id, entity_id, entity_name, sector, date, leg_type, direction, amount_zar,
       upper(currency) AS currency, channel, beneficiary_name, reference, CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM (SELECT DISTINCT * FROM payment_legs)
