"""Statistical models of trade, fitted with Spark ML or from aggregates computed in Spark."""
