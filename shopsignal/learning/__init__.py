"""Models trained on browsing, offer and catalog data."""
