"""Review text jobs, from preprocessing to star rating prediction."""
