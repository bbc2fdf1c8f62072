"""Cleaning and profiling of quiz exports. Inputs are a few very large files, so they are not processed file by file."""
