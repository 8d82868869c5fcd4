"""Models fitted with Spark aggregations: rates, hedge ratios and volume profiles."""
