"""Models trained on the trip table, using aggregations for training and joins for prediction."""
