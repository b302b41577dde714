SELECT code, style_code, brand, product_name, description, soh, incoming
FROM products
WHERE description != ''
