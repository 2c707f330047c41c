"""Operators that prepare text corpora for training language models.

Each module holds one operator, working on DataFrames of any columns it does not name, and
the job that applies it to the stored tables of a folder:

- ``simhash``        near-duplicate documents by fingerprint distance
- ``packing``        documents tokenised and packed into fixed-length sequences
- ``url_lists``      captures checked against dated block and allow lists
- ``sharding``       shards that all hold the same mixture of sources
- ``licenses``       licence texts found by alignment with templates
- ``contamination``  benchmark items found inside documents
- ``line_dedup``     near-identical lines kept once over the corpus
- ``quality``        documents that do not look like their language
- ``secrets``        credentials and random strings
- ``language``       language identification by character models
- ``middles``        documents rearranged for filling in a missing middle
- ``open_windows``   documents packed as they are read
- ``repeats``        documents that repeat themselves

``staging`` and ``components`` are shared by them.
"""
