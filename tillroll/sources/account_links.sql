-- Every ordered pair of accounts that share a usable tax id or e-mail.
WITH keys AS (
    SELECT customer_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS shared FROM shop_customers
    WHERE length(shared) = 11 AND shared <> '00000000000'
    UNION
    SELECT customer_id, lower(trim(email, ' ')) AS shared FROM shop_customers
    WHERE regexp_full_match(shared, '[^@]+@[^@]+')
)
SELECT DISTINCT a.customer_id AS account, b.customer_id AS neighbour
FROM keys a JOIN keys b ON a.shared = b.shared AND a.customer_id <> b.customer_id
