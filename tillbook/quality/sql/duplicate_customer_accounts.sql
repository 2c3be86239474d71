-- Accounts that share an email address.
WITH accounts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS email_key, signup_date, count(DISTINCT order_id) AS n_orders
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
    WHERE contains(email, '@')
    GROUP BY ALL
)
SELECT customer_id, email_key, count(*) OVER same_email AS n_accounts,
    first_value(customer_id) OVER (same_email ORDER BY signup_date NULLS LAST, customer_id) AS keep_customer_id,
    n_orders, (sum(n_orders) OVER same_email)::BIGINT AS group_orders
FROM accounts
WINDOW same_email AS (PARTITION BY email_key)
QUALIFY n_accounts > 1
