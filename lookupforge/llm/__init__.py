"""Preparation of text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns one;
``queries`` applies them to a folder of corpus tables with the settings meant
for production.
"""
