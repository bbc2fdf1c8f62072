"""Keyword advertising: bid analysis and budget-constrained allocation of queries to advertisers."""
