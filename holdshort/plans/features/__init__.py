"""Row-level, peer and history features for flights."""
