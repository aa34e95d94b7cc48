"""Analysis of relationships among ingredients and recipes."""
