"""Spatial point analytics: densities, contours, hot spots, medoids and nearest neighbours."""
