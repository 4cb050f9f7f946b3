"""Reading and checking the table extracts and the change feed."""
