"""Models for promotion and attrition prediction, rating and pay drivers, and store forecasts."""
