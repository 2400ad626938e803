"""Jobs that turn a folder of documents into language-model training data."""
