SELECT seq, os, product.category AS category, product.name AS product, 1 AS one FROM app_events
