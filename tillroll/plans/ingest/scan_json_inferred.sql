SELECT tax_id, birth_date::VARCHAR AS birth_date, email, customer_id,
       CASE WHEN c.interests IS NOT NULL
            THEN coalesce(list_aggr(c.interests, 'string_agg', '|'), '') END AS interests,
       name, coalesce(list_count(map_values(portfolio)), 0)::INTEGER AS asset_count,
       list_sum(map_values(portfolio))::DOUBLE AS portfolio_total
FROM shop_customers c
