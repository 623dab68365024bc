"""Data cleaning and feature engineering for each type of lending record."""
