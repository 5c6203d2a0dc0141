"""Supervised challenger models for the hand-written rules, plus unsupervised segmentation and anomaly detection."""
