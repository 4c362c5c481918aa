"""Structured Streaming jobs over readings and retweets arriving in order."""
