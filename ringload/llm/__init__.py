"""Operators for preparing text corpora: language, duplicates, quality, mixing, packing, archives.

Each module holds one operator as DataFrame functions with their own
parameters, and the job that applies it to a whole table. Text work runs in
``mapInArrow``: Spark partitions and shuffles the rows, and NumPy handles a
few megabytes of a column at a time.
"""
