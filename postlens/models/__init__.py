"""Models trained on posts: sentiment, hashtag suggestions, word vectors and themes."""
