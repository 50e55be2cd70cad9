"""Model evaluation reports based on logged flight delay probabilities."""
