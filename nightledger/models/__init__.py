"""Statistical models of prices, ratings, hosts, demand and comments."""
