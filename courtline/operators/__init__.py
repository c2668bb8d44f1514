"""DataFrame operators: cleaning, validation, stints, ratings, quality, publishing."""
