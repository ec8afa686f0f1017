"""Analyses of the monthly reviews: rankings, trends, training and promotions."""
