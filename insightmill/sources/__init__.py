"""Readers for job inputs.

A data directory holds each input either as the Parquet table ``NAME.parquet`` or as raw export files. Both are read
with an explicit schema into the same columns, so every job supports either format. Each module documents its raw file
format.
"""
