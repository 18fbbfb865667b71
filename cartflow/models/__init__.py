"""Models trained on clickstream history and the archive of scored carts."""
