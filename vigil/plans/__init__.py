"""Jobs: each reads the classifier's tables from a folder and composes operators."""
