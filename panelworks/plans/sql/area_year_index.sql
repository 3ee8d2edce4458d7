SELECT * FROM area_index
