"""Models trained on posts: related words, topics, countries, hashtags and volume forecasts."""
