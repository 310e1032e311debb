"""Training-data operations on documents, web pages and vectors."""
