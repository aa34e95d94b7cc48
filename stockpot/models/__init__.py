"""Machine learning models that estimate information missing from the catalog."""
