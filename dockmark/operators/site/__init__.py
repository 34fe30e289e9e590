"""Graph, navigation and search operators for the page records of a published site."""
