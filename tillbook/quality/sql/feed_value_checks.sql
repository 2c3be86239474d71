-- Missing values and violations of the range, list, naming and date rules.
WITH verdicts (table_name, rule, holds) AS (
    SELECT 'order_items', 'quantity', list(quantity >= 1)
    FROM order_items
    UNION ALL
    SELECT 'order_items', 'discount', list(discount BETWEEN 0 AND 0.35)
    FROM order_items
    UNION ALL
    SELECT 'shop_orders', 'payment_method', list(payment_method IN ('card', 'cash', 'transfer', 'bizum'))
    FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'order_date', list(order_date BETWEEN DATE '2024-01-01' AND DATE '2025-03-31')
    FROM shop_orders
    UNION ALL
    SELECT 'shop_products', 'list_price', list(list_price >= 1)
    FROM shop_products
    UNION ALL
    SELECT 'shop_products', 'category', list(
        category IN ('Despensa', 'Droguería', 'Papelería', 'Jardín', 'Ferretería', 'Óptica', 'Calzado', 'Música'))
    FROM shop_products
    UNION ALL
    SELECT 'shop_products', 'name_prefix', list(starts_with(product_name, upper(left(category, 3))))
    FROM shop_products
)
SELECT table_name, rule, coalesce(len(holds), 0) AS checked,
    coalesce(len([1 FOR verdict IN holds IF verdict IS NULL]), 0) AS missing,
    coalesce(len([1 FOR verdict IN holds IF NOT verdict]), 0) AS violations
FROM verdicts
