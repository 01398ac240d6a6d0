"""The product catalog: descriptions, display names, upload validation, change feed and history."""
