SELECT customer_id, name, birth_date, tax_id, email,
       CASE WHEN c.interests IS NOT NULL
            THEN coalesce(list_aggr(c.interests, 'string_agg', '|'), '') END AS interests,
       cardinality(portfolio)::INTEGER AS asset_count,
       list_sum(map_values(portfolio))::DOUBLE AS portfolio_total
FROM customer_records c
