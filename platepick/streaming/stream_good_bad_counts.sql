SELECT * FROM two_sided
