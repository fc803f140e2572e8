WITH purchases AS (
    SELECT price_text,
        CASE
            WHEN price IS NOT NULL THEN 'integer'
            WHEN price_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'other_number'
            WHEN quoted_number THEN 'numeric_text'
            WHEN coalesce(price_text, '') = '' THEN 'missing'
            ELSE 'other'
        END AS price_form
    FROM {{log_events}}
    WHERE event_type = 'purchase'
)
SELECT price_form, count(*) AS purchases,
    sum(try_cast(price_text AS DOUBLE)) FILTER (price_form NOT IN ('missing', 'other')) AS amount,
    if(price_form = 'integer', 0, amount) AS lost_amount
FROM purchases
GROUP BY price_form
