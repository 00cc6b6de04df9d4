"""Sources: the project's tables, landed CSV lines and CSV files."""
