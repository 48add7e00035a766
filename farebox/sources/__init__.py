"""Sources: topics, landing-area files and the static code dictionaries."""
