SELECT lower(brand) AS brand, code, product_name, style_code,
       coalesce(retail_price, 0) AS retail_price, wholesale_price
FROM products
WHERE wholesale_price > 0
