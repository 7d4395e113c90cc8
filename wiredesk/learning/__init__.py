"""Models trained on the feed: sentiment, lexicon weights, topics and volume forecasts."""
