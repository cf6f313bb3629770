"""Classifiers on lake tables with MLlib pipelines: train with a key-based
hold-out, evaluate on held-out rows, save, reload and score."""
