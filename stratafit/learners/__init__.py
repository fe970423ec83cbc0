"""Classifiers that train many models at once by sharing scans of a distributed table."""
