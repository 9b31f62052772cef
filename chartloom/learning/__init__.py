"""Machine learning models trained on clinical records and evaluated on held-out data."""
