SELECT * FROM {{_importances}} WHERE ranking <= 5
