"""Shopping assistant: generate grounded replies for a table of chat requests and audit the reply log."""
