-- Periods of unchanged list price.
WITH prices AS (
    SELECT product_id, valid_from, arg_max(list_price, change_id) AS price
    FROM price_changes
    WHERE valid_from IS NOT NULL AND list_price IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM prices QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, valid_from, lead(valid_from) OVER in_turn AS valid_to, price AS list_price,
    (row_number() OVER in_turn)::INT AS version
FROM changes
WINDOW in_turn AS (PARTITION BY product_id ORDER BY valid_from)
