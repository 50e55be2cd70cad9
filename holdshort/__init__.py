"""Point-in-time features, classifier training and evaluation for labelled event tables on Spark."""

__version__ = "0.1.0"
