"""Training and validation sets, cross-validation folds and category encodings."""
