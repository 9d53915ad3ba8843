"""Keyword reaction analytics: the words, hashtags and places that co-occur with a keyword."""

__version__ = "0.1.0"
