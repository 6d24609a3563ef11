-- Each dataset's number of fields, and the positions of its integers and amounts.
SELECT * FROM (VALUES
    ('customers', 5, [], []), ('sellers', 4, [], []), ('products', 9, [], []),
    ('category_translation', 2, [], []), ('orders', 8, [], []), ('order_items', 7, [2], [6, 7]),
    ('order_payments', 5, [2, 4], [5]), ('order_reviews', 7, [3], [])
) AS layouts(dataset, width, integers, amounts)
