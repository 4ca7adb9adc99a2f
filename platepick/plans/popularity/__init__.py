"""Jobs that count reviews and check-ins and rank restaurants by them."""
