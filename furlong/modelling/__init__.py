"""Gradient-boosted tree models for win prediction: parameters, training, tuning and scoring."""
