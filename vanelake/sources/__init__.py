"""Data sources: the weather service, the message topic and the datasets in a data directory."""
