"""Fit, save and load text classifiers."""
