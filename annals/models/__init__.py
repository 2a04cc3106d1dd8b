"""Prediction and segmentation models trained on general payments."""
