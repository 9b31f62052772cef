"""Patient identity resolution across records, loads and providers."""
