SELECT feature, roc_auc AS auc FROM features_as_scores WHERE split_name = 'train'
