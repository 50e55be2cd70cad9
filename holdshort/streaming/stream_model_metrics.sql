SELECT * FROM classification_metrics
