"""Jobs that prepare text corpora for language-model training.

Language identification, quality rules and scores, near-duplicate groups, URL
rules, tokenization, sequence packing, vector search and chat repair. Every
operator takes DataFrames and returns DataFrames; ``queries`` applies each one
to the tables of a folder.
"""
