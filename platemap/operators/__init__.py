"""Distributed operators for spatial joins, clustering, outlines, graphs and ranking."""
