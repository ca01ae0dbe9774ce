"""Tillroll loads, cleans, models and reports on retail sales and catalog data with Spark."""
