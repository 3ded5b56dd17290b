"""Multiclass models trained by distributed aggregation, with resampling and inspection utilities."""
