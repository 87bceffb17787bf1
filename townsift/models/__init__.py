"""Machine learning jobs: classification, forecasting and clustering."""
