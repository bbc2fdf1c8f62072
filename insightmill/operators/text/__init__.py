"""Text features, sentiment classifiers and lexicon-based sentiment analysis."""
