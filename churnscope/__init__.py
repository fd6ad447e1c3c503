"""Customer-retention analytics on Spark: features, scores, segment tables, model quality, survival, uplift and monitoring."""
