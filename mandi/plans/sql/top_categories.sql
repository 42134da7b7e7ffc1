SELECT (row_number() OVER (ORDER BY revenue DESC, subcategory ASC NULLS LAST))::INTEGER AS rank, subcategory, revenue
FROM (SELECT p.subcategory, sum(f.corrected_price)::DOUBLE AS revenue
      FROM txn_fact f JOIN product_dim p ON f.product_id = p.product_id
      GROUP BY p.subcategory)
ORDER BY rank LIMIT 5
