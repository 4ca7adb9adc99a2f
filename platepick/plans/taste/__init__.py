"""Jobs that train taste models on ratings and generate recommendations."""
