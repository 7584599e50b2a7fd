"""Prediction and clustering models trained on call history."""
