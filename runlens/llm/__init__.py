"""Preparing text corpora for model training.

Each module holds one operation over a table of documents, vectors or web
pages: cleaning, duplicate removal, decontamination, scoring, mixing and
output. The last function of a module applies it to a folder of tables.
"""
