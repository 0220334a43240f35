"""Clustering of products by price profile, and cluster quality evaluation."""
