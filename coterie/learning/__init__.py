"""Models trained on the graph and on user-business pairs."""
