SELECT * EXCLUDE (dataset) FROM {first_city_points} WHERE dataset = 'load_history'
