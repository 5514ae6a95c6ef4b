"""Inference, clustering and anomaly detection on embedding vectors."""
