SELECT * FROM (${point_features})
