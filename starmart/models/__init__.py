"""Prediction and clustering models trained on site activity using aggregations and Spark MLlib."""
