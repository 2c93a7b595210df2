"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables. Columns named in the signatures are the
only ones read, so extra columns never clash.
"""
