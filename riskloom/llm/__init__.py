"""Corpus preparation for training data: filters, de-duplication, decontamination and mixing.

Each module holds one operator (``DataFrame -> DataFrame``) and a job that applies it to a
folder of tables.
"""
