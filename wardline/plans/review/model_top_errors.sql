SELECT * FROM {{_confusions}} WHERE ranking <= 5 AND error_count > 0
