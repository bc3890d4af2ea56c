"""Prediction and segmentation models trained on the chart history."""
