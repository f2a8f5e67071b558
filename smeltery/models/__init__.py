"""Models trained on warehouse data. Each returns predictions alongside actuals for evaluation."""
