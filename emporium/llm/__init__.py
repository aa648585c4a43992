"""Preparation of text corpora for language-model training.

Each module holds one operator as functions on DataFrames, and the job that
applies it to a folder of Parquet tables.
"""
