"""DataFrame-to-DataFrame operators: cleaning, checks, features, portfolios, datasets and models."""
