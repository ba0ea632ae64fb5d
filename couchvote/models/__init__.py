"""The biased matrix factorization model: prediction, persistence and training algorithms."""
