"""Small models that impute missing feed data. Each is fitted only on the rows passed to it."""
