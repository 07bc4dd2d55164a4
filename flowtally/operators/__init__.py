"""General-purpose DataFrame operators shared by the word, window and clustering jobs."""
