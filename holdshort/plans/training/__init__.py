"""Train, tune, explain and apply the delay classifier."""
