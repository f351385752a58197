SELECT DISTINCT * FROM explode_delimited
