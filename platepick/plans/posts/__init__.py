"""Jobs that match short posts to restaurants and predict ratings from their text."""
