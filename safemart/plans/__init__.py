"""Jobs over a folder of source extracts, and the governed refresh that composes them."""
