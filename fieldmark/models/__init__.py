"""Fitting, saving and applying presence models."""
