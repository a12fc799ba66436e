"""Prediction and clustering models trained on the archive and the edit log."""
