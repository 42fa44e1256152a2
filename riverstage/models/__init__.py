"""Statistical models of the gauge network, fitted with distributed aggregations."""
