-- Pareto class of every product; the running share of revenue is computed in view product_classes.
FROM product_classes
|> ORDER BY Revenue DESC, ProductID
